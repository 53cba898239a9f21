"""The registry's CSV export: encodings, quotes, broken lines, column order."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter

import pytest

from aquaflow.plans import loading
from aquaflow.sources import registry as rg
from aquaflow.sources.quoted_csv import read_quoted_csv
from aquaflow.sources.tables import REGISTRY_COLUMNS, read_stored
from tests.compare import assert_same_rows


def exported(rows, columns, end="\n", broken_every=0) -> str:
    """Rows (dictionaries) as the city exports them."""
    out = io.StringIO()
    writer = csv.writer(out, delimiter=";", quoting=csv.QUOTE_MINIMAL, lineterminator=end)
    writer.writerow([c.upper() for c in columns])
    for k, row in enumerate(rows, 1):
        writer.writerow(["" if row[c] is None else row[c] for c in columns])
        if broken_every and k % broken_every == 0:
            writer.writerow(["Кленовая Роща"] * 20)
    return out.getvalue()


@pytest.mark.parametrize("encoding", ["cp1251", "utf-8", "utf-8-sig"])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_any_encoding_and_order_gives_the_registry_import(spark, request, tmp_path, folder, encoding):
    raw = read_stored(spark, request.getfixturevalue(folder), "registry_raw")
    rows, columns = [r.asDict() for r in raw.collect()], list(REGISTRY_COLUMNS)
    # Made-up line breaks, quotes and separators inside fields of the district.
    rows += [dict(rows[0], unom=str(k), district="Кленовая Роща", address=a) for k, a in enumerate(
        ["ул. Лесная,\nдом 1", 'ООО "Ключ"; стр. 2', '"', "\n\n", " a ", 'x;"\n";y', "конец\n"])]
    rng = random.Random(3)
    rng.shuffle(rows)
    rng.shuffle(columns)
    text = exported(rows, columns, broken_every=100)
    (tmp_path / "registry.csv").write_bytes(text.encode(encoding, "replace"))
    if encoding == "cp1251":
        rows = [{c: None if v is None else v.encode(encoding, "replace").decode(encoding) for c, v in r.items()} for r in rows]
    want = rg.registry_import(spark.createDataFrame([tuple(r[c] for c in REGISTRY_COLUMNS) for r in rows], raw.select(*REGISTRY_COLUMNS).schema), "Кленовая Роща")
    assert_same_rows(loading.registry_csv_import(spark, str(tmp_path)), want.toPandas())


def test_records_over_many_blocks(spark, tmp_path):
    rng = random.Random(5)
    rows = [{"a": str(k), "b": "".join(rng.choice(['"', "\n", ";", "я", "x"]) for _ in range(rng.randint(0, 60)))} for k in range(3000)]
    (tmp_path / "t.csv").write_bytes(exported(rows, ["b", "a"]).encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        found = read_quoted_csv(spark, str(tmp_path), ["a", "b"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old[0])
        spark.conf.set("spark.sql.files.openCostInBytes", old[1])
    assert Counter(map(tuple, found)) == Counter((r["a"], r["b"]) for r in rows)


def test_short_long_and_empty_lines(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes("A;B;C\r\n1;2;3\r\n\r\n4\r\n5;6;7;8\r\n;;\r\n9;\"x\r\ny\";".encode())
    found = {tuple(r) for r in read_quoted_csv(spark, str(tmp_path), ["c", "a", "b"]).collect()}
    assert found == {("3", "1", "2"), (None, "4", None), ("", "", ""), ("", "9", "x\r\ny")}


def test_missing_columns_are_named(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes("a;b\n1;2\n".encode())
    with pytest.raises(rg.MissingColumnsError, match="c, d"):
        read_quoted_csv(spark, str(tmp_path), ["c", "a", "d"])
    (tmp_path / "t.csv").write_bytes(b"")
    with pytest.raises(rg.MissingColumnsError, match="a, b"):
        read_quoted_csv(spark, str(tmp_path), ["a", "b"])
