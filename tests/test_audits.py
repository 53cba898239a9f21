"""Jobs that look back (leaks per day, revised alarms, status history) and jobs
that keep keyed tables up to date (registry refresh, test stands)."""

from __future__ import annotations

import pytest

from aquaflow.plans import loading, monitoring, monitoring_sql, upkeep
from aquaflow.plans.store import read_written
from aquaflow.sources import registry
from aquaflow.sources.tables import HOUSE_REGISTRY
from tests.compare import assert_same_rows, duck_rows

JOBS = [
    (monitoring.leak_volume_daily, monitoring_sql.LEAK_VOLUME_DAILY),
    (monitoring.incident_revisions, monitoring_sql.INCIDENT_REVISIONS),
    (upkeep.fill_test_stands, monitoring_sql.TEST_STAND_COPY),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck_rows(data_dir, sql))


def test_stands_take_all_of_their_donor(spark, sf0001):
    hourly = upkeep.fill_test_stands(spark, sf0001)
    pairs = {(r.donor_id, r.id_house) for r in hourly.select("donor_id", "id_house").distinct().collect()}
    assert pairs
    for name, time in (("stand_series", "time_5min"), ("stand_forecast", "ds")):
        table = read_written(spark, name)
        for donor, stand in pairs:
            rest = [c for c in table.columns if c != "id_house"]
            own, given = (table.filter(table["id_house"] == k).select(*rest).distinct() for k in (donor, stand))
            assert own.exceptAll(given).isEmpty() and given.exceptAll(own).isEmpty(), (name, time)


def _row(unom, address, id_house=None):
    values = (unom, address, address, "d", None, "1")
    return values if id_house is None else (id_house, *values)


def test_refresh_keeps_keys_and_sets_unclear_rows_aside(spark):
    stored = spark.createDataFrame([_row(1, "a", 10), _row(1, "a2", 11), _row(2, "b", 12), _row(3, "c", 13), _row(4, None, 14)],
                                   HOUSE_REGISTRY)
    keyless = HOUSE_REGISTRY[1:]
    clean = spark.createDataFrame([_row(1, "A"), _row(1, "A"), _row(2, "b"), _row(3, "x"), _row(3, "y"), _row(None, "z"),
                                   _row(9, "new"), _row(7, None)], type(HOUSE_REGISTRY)(keyless))
    fresh = registry.refresh_keyed(stored, clean)
    got = {(r.id_house, r.unom, r.address, r.change) for r in fresh.collect()}
    assert got == {(10, 1, "A", "updated"), (11, 1, "a2", "kept"), (12, 2, "b", "same"), (13, 3, "c", "kept"),
                   (14, 4, None, "kept"), (15, 7, None, "new"), (16, 9, "new", "new")}
    aside = {(r.address, r.reason) for r in registry.set_aside(clean).collect()}
    assert aside == {("x", "several_rows"), ("y", "several_rows"), ("z", "no_unom")}
    again = registry.refresh_keyed(fresh.drop("change"), clean)
    assert {r.change for r in again.collect()} == {"same", "kept"}
    assert {tuple(r)[:-1] for r in again.collect()} == {tuple(r)[:-1] for r in fresh.collect()}


def test_refresh_of_stored_registry_repeats_nothing(spark, odd):
    keyed = loading.registry_refresh(spark, odd)
    assert keyed.count() == keyed.select("id_house").distinct().count()
