"""Delimited text files whose quoted fields may hold line breaks, read by many tasks.

Spark reads such a file in one task, since a line break alone doesn't tell
where a record ends.  Here every line is read where it lies.  A line begins a
record when the number of quotes before it in its file is even; that number
comes from the quotes of earlier lines in the same block and the totals of
earlier blocks.

The encoding is told from the bytes: a file that is valid UTF-8 throughout is
read as such, any other as Windows-1251.  Quotes, separators and line breaks
are the same bytes in both, so texts are only decoded field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquaflow.session import checkpoint_root

#: Characters of the bytes 128 to 255 in Latin-1 and in Windows-1251 (152 stands for nothing there).
_BYTES = bytes(range(128, 152)) + bytes(range(153, 256))
LATIN, CYRILLIC = _BYTES.decode("latin-1"), _BYTES.decode("cp1251")
_MARK = b"\xef\xbb\xbf".decode("latin-1")


class MissingColumnsError(ValueError):
    """A file lacks required columns."""


def as_bytes_1251(text: Column) -> Column:
    """A text's Windows-1251 bytes."""
    return F.encode(F.translate(text, CYRILLIC, LATIN), "ISO-8859-1")


def _decoded(field: Column, utf8: Column) -> Column:
    """A field, read as Latin-1, in its file's encoding."""
    return F.when(utf8, F.decode(F.encode(field, "ISO-8859-1"), "UTF-8")).otherwise(F.translate(field, LATIN, CYRILLIC))


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines in Latin-1 with their file, block and order in the block, read once."""
    checkpoint_root(spark)
    raw = spark.read.option("lineSep", "\n").text(path)
    line = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    return raw.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                      F.monotonically_increasing_id().alias("place"), line.alias("line"),
                      F.expr("is_valid_utf8(value)").alias("utf8"), (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))).alias("quotes")).checkpoint()


def _records(lines: DataFrame) -> DataFrame:
    """Lines joined to records: ``file``, ``start`` (block and place of the first line), ``record``, ``utf8``."""
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)

    totals = lines.groupBy("file", "block").agg(F.sum("quotes").alias("n"))
    totals = totals.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    before = F.col("before") + F.coalesce(F.sum("quotes").over(within), F.lit(0))
    marked = lines.join(totals, ["file", "block"]).withColumn("first", F.when(before % 2 == 0, F.struct("block", "place")))
    # A record that an earlier block began goes on until this block begins one.
    opened = marked.groupBy("file", "block").agg(F.max("first").alias("last"))
    opened = opened.select("file", "block", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    named = marked.withColumn("start", F.last("first", ignorenulls=True).over(upto)).join(opened, ["file", "block"])
    parts = F.transform(F.array_sort(F.collect_list(F.struct("block", "place", "line"))), lambda p: p.line)
    return (named.groupBy("file", F.coalesce("start", "carried").alias("start"))
            .agg(F.regexp_replace(F.array_join(parts, "\n"), r"\r\z", "").alias("record"), F.bool_and("utf8").alias("utf8"))
            .filter("record != ''"))


def _fields(record: Column, sep: str) -> Column:
    """A record's fields without their quotes."""
    field = r'("[^"]*+(?:""[^"]*+)*+"|[^{0}]*+){0}'.format(f"\\{sep}")
    cut = F.regexp_extract_all(F.concat(record, F.lit(sep)), F.lit(field), F.lit(1))

    def unquoted(f: Column) -> Column:
        inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(f.startswith('"') & f.endswith('"') & (F.length(f) > 1), inner).otherwise(f)

    return F.transform(cut, unquoted)


def read_quoted_csv(spark: SparkSession, path: str, columns: list[str], sep: str = ";") -> DataFrame:
    """The given text columns of all files at ``path``.

    Each file begins with a header; its column names count in any case and
    order, and further columns are left out.  Fails with the names of columns
    that a file lacks.  Records with more fields than the header are skipped,
    shorter ones are filled up with nulls, empty lines count for nothing.
    White space stays as it is.
    """
    rows = _records(_lines(spark, path)).select("file", "start", "utf8", _fields(F.col("record"), sep).alias("fields"))
    files = rows.groupBy("file").agg(F.min("start").alias("start"), F.min_by("fields", "start").alias("header"),
                                     F.bool_and("utf8").alias("utf8"))
    names = F.transform("header", lambda f: F.upper(F.trim(F.replace(f, F.lit(_MARK), F.lit("")))))
    files = files.withColumn("header", names)
    wanted = F.array(*(F.lit(c.upper()) for c in columns))
    lacking = files.select(F.explode(F.array_except(wanted, "header"))).distinct().collect()
    if lacking or files.isEmpty():
        gone = {r[0] for r in lacking} or {c.upper() for c in columns}
        raise MissingColumnsError(f"{path} lacks columns: {', '.join(c for c in columns if c.upper() in gone)}")
    kept = rows.drop("utf8").join(files.withColumnRenamed("start", "top"), "file").filter(
        (F.col("start") != F.col("top")) & (F.size("fields") <= F.size("header")))
    place = {c: F.array_position("header", c.upper()).cast("int") - 1 for c in columns}
    return kept.select(*(_decoded(F.get("fields", place[c]), F.col("utf8")).alias(c) for c in columns))
