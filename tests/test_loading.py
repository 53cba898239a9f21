"""Loading jobs: SQL cross-checks, laws of the keyed registry, merges."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aquaflow.plans import loading, loading_sql
from aquaflow.sources import registry as rg
from aquaflow.sources.tables import read_stored
from tests.compare import assert_same_rows, duck_rows

JOBS = [
    ("registry_import", loading_sql.REGISTRY_IMPORT),
    ("readings_load", loading_sql.READINGS_LOAD),
    ("readings_profile", loading_sql.READINGS_PROFILE),
    ("reading_gaps", loading_sql.READING_GAPS),
    ("meter_constant_runs", loading_sql.METER_CONSTANT_RUNS),
    ("table_column_list", loading_sql.TABLE_COLUMN_LIST),
    ("meter_reporting_delay", loading_sql.METER_REPORTING_DELAY),
    ("late_row_share", loading_sql.LATE_ROW_SHARE),
    ("meter_fault_signs", loading_sql.METER_FAULT_SIGNS),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(loading, name)(spark, data_dir), duck_rows(data_dir, sql))


def test_conversions(spark):
    # Made-up registry fields in the notations the export uses.
    rows = [(" 3015555 ", "3.043078E+6", "12-34", "inf", "NaN", "", "1234.9")]
    df = spark.createDataFrame([(v,) for v in rows[0]], "x string")
    got = [r[0] for r in df.select(rg.parse_unom(F.col("x"))).collect()]
    assert got == [3015555, 3043078, None, None, None, None, 1234]
    texts = spark.createDataFrame([("123.0",), ("12.5",), ("Р-5002",), ("7.7E+3",)], "x string")
    assert [r[0] for r in texts.select(rg.integer_text(F.col("x"))).collect()] == ["123", "12.5", "Р-5002", "7700"]
    kladr = spark.createDataFrame([("7.700039774600E+12",), ("10.5",), ("11.5",), ("abc",)], "x string")
    assert [r[0] for r in kladr.select(rg.rounded_digits(F.col("x"))).collect()] == \
        ["7700039774600", "10", "12", "abc"]
    dates = spark.createDataFrame([("14.09.1995 0:00:00",), ("13.7.00",), ("23.10.97",), ("2008-03-11",),
                                   ("31.02.2011",), ("2015/13/45",), ("нет",)], "x string")
    got = [str(r[0]) for r in dates.select(rg.parse_day_first_date(F.col("x"))).collect()]
    assert got == ["1995-09-14", "2000-07-13", "1997-10-23", "2008-03-11", "None", "None", "None"]


def test_missing_columns_are_named(spark, odd):
    raw = read_stored(spark, odd, "registry_raw").drop("kladr", "p91")
    with pytest.raises(rg.MissingColumnsError, match="kladr, p91"):
        rg.registry_import(raw, "Кленовая Роща")


def test_house_keys(spark, odd):
    clean = rg.registry_import(read_stored(spark, odd, "registry_raw"), "Кленовая Роща")
    keyed = loading.house_key_assign(spark, odd)
    ids = sorted(r.id_house for r in keyed.collect())
    assert ids == list(range(1, clean.count() + 1))
    assert keyed.drop("id_house").exceptAll(clean.select(*rg.KEYED_COLUMNS)).count() == 0
    assert clean.select(*rg.KEYED_COLUMNS).exceptAll(keyed.drop("id_house")).count() == 0
    first = sorted(map(tuple, keyed.collect()), key=str)
    again = loading.house_key_assign(spark, odd)
    assert sorted(map(tuple, again.collect()), key=str) == first


def test_reporting_counts_within_error(spark, sf001):
    approx = {r.day: r for r in loading.reporting_counts_approx(spark, sf001).collect()}
    exact = duck_rows(sf001, "SELECT CAST(time_5min AS DATE) AS day, count(DISTINCT id_house) AS h, "
                             "count(DISTINCT meter_id) AS m, count(*) AS n FROM water_readings GROUP BY 1")
    assert len(approx) == len(exact)
    for row in exact.itertuples():
        got = approx[row.day.date() if hasattr(row.day, "date") else row.day]
        assert abs(got.n_houses - row.h) <= 0.05 * row.h and abs(got.n_meters - row.m) <= 0.05 * row.m
        assert got.n_rows == row.n


def test_column_lists(spark, odd):
    rows = {r.table_name: r for r in loading.table_column_list(spark, odd).collect()}
    assert rows["retrain_log"].columns == "model_name, date_relearn, status_relearn"
    assert rows["registry_raw"].n_columns == 16
