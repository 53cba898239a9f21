"""Serving jobs against their plain-SQL statements and small hand cases."""

from __future__ import annotations

import pytest

from aquaflow.operators import serving as sv
from aquaflow.plans import serving, serving_sql
from tests.compare import assert_same_rows, duck_rows

JOBS = [
    ("dashboard_counters", serving_sql.DASHBOARD_COUNTERS),
    ("region_counters", serving_sql.REGION_COUNTERS),
    ("house_list", serving_sql.HOUSE_LIST),
    ("house_list_by_colour", serving_sql.HOUSE_LIST_BY_COLOUR),
    ("house_list_search", serving_sql.HOUSE_LIST_SEARCH),
    ("problem_houses_a", serving_sql.PROBLEM_HOUSES_A),
    ("problem_houses_b", serving_sql.PROBLEM_HOUSES_B),
    ("house_card", serving_sql.HOUSE_CARD),
    ("house_options", serving_sql.HOUSE_OPTIONS),
    ("option_search", serving_sql.OPTION_SEARCH),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(serving, name)(spark, data_dir), duck_rows(data_dir, sql))


@pytest.fixture(scope="module")
def sample(spark):
    # Five made-up buildings with one status each.
    status = spark.createDataFrame(
        [(1, 1001, "Work", "Red"), (2, 1002, None, "Green"), (3, 1003, "New", "Yellow"),
         (4, 1004, "Resolved", "Green"), (5, 1005, "Repair", "Red")],
        "id_house long, unom long, status_incident string, house_health string")
    registry = spark.createDataFrame(
        [(1, 1001, "ул. Ленина, 1", "Ленина, 1", "Заречье", "f1", "77"),
         (2, 1002, "ул. Пушкина, 5", "Пушкина, 5", "Заречье", "f2", "77"),
         (3, 1003, "ул. Садовая, 10", "", "Заречье", "f3", "77"),
         (4, 1004, "ул. Тверская, 15", "Тверская, 15", "Заречье", "f4", "77"),
         (5, 1005, None, None, "Заречье", "f5", "77")],
        "id_house long, unom long, address string, simple_address string, district string, "
        "n_fias string, nreg string")
    return status, registry


def test_counters_and_colours(sample):
    status, registry = sample
    c = sv.dashboard_counters(status).collect()[0]
    assert (c.red, c.yellow, c.green, c.in_work, c.total_current_failures, c.processed_current) == (2, 1, 2, 3, 3, 2)
    items = {r.house_id: r for r in sv.house_list(status, registry, "Заречье").collect()}
    assert [items[str(i)].status for i in range(1, 6)] == ["in_work", "green", "in_work", "green", "in_work"]
    assert items["3"].address == "ул. Садовая, 10" and items["5"].address == "Адрес не указан"
    red = sv.house_list_by_colour(status, registry, "Заречье", colour="red").collect()
    assert sorted(r.house_id for r in red) == ["1", "5"]
    with pytest.raises(ValueError):
        sv.house_list_by_colour(status, registry, "Заречье", colour="blue")


def test_problem_houses(sample):
    status, registry = sample
    a = sv.problem_houses_a(status, registry).collect()
    assert [r.id_house for r in a] == [1, 3, 5] and a[0].total == 3
    assert a[2].line == "Адрес неизвестен (УНОМ: 1005) — Критический инцидент, инцидент: Repair"
    b = sv.problem_houses_b(status, registry).collect()
    assert [r.id_house for r in b] == [1, 3, 4, 5]
    assert b[2].line == "Тверская, 15 - Норма (Resolved)" and b[3].line == "None - Критический инцидент (Repair)"


def test_search_is_case_insensitive(sample):
    status, registry = sample
    lower = sv.house_list_search(status, registry, "Заречье", "садов").collect()
    upper = sv.house_list_search(status, registry, "Заречье", "САДОВ").collect()
    assert [r.house_id for r in lower] == ["3"] == [r.house_id for r in upper]


def test_russian_sort_order(spark):
    # Made-up addresses covering ё, case and Latin text.
    status = spark.createDataFrame([(i, i, None, "Green") for i in range(1, 8)],
                                   "id_house long, unom long, status_incident string, house_health string")
    names = ["ель", "Ёлка", "абв", "Ель", "жук", "еж", "ёж"]
    registry = spark.createDataFrame([(i + 1, i + 1, n, n, "d", None, None) for i, n in enumerate(names)],
                                     "id_house long, unom long, address string, simple_address string, "
                                     "district string, n_fias string, nreg string")
    out = sv.house_list_sort(status, registry, "d").orderBy("position").collect()
    assert [r.address for r in out] == ["абв", "еж", "ёж", "Ёлка", "ель", "Ель", "жук"]
    assert [r.position for r in out] == list(range(1, 8))


def test_global_position_many_partitions(spark):
    from pyspark.sql import functions as F
    from aquaflow.functions.ranking import global_position
    df = spark.range(0, 5000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 5000)
    out = global_position(df, [F.col("k").desc()]).select("k", "position").toPandas()
    assert sorted(out.position.tolist()) == list(range(1, 5001))
    assert (out.sort_values("position").k.tolist() == sorted(out.k.tolist(), reverse=True))


def test_sort_by_unom_numbers(spark, sample):
    status, registry = sample
    items = sv.house_list(status, registry, "Заречье")
    rows = sv.sort_house_list(items, by="unom", ascending=False).orderBy("position").collect()
    assert [r.house_id for r in rows] == ["5", "4", "3", "2", "1"]


def test_export_round_trip(spark, sample, tmp_path):
    status, registry = sample
    items = sv.house_list(status, registry, "Заречье")
    path = str(tmp_path / "export")
    sv.export_house_list_csv(items, path)
    back = spark.read.option("header", True).csv(path)
    assert back.columns == ["УНОМ", "Адрес", "Текущий статус"]
    expected = {(r.unom, r.address, r.incident_status) for r in items.collect()}
    assert {tuple(r) for r in back.collect()} == expected


@pytest.mark.parametrize("descending", [False, True])
def test_list_page_joins_all_filters(spark, sf001, descending):
    page = serving.house_list_page(spark, sf001, "green", "В работе", "КЛЕНОВАЯ", "unom", descending).orderBy("position").collect()
    both = serving.house_list_by_colour(spark, sf001, colour="green", label="В работе").collect()
    found = {r.house_id for r in serving.house_list_search(spark, sf001, search="кленовая").collect()}
    assert {r.house_id for r in page} == {r.house_id for r in both} & found
    assert [r.position for r in page] == list(range(1, len(page) + 1))
    sign = -1 if descending else 1
    keys = [(sign * int(r.unom), int(r.house_id)) for r in page]
    assert keys == sorted(keys)


def test_page_sorts_building_ids_as_text(spark, sf0001):
    status = spark.createDataFrame([(h, h, None, "Green") for h in (2, 13, 21)], "id_house long, unom long, status_incident string, house_health string")
    registry = spark.createDataFrame([(h, h, f"ул. {h}\\", None, None, None, None) for h in (2, 13, 21)],
                                     "id_house long, unom long, address string, simple_address string, district string, n_fias string, nreg string")
    assert [r.house_id for r in sv.house_list_page(status, registry, "Заречье", sort="house_id").orderBy("position").collect()] == ["13", "2", "21"]
    assert [r.house_id for r in sv.house_list_search(status, registry, "Заречье", "3\\").collect()] == ["13"]
