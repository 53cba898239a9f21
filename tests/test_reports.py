"""Report texts: SQL cross-checks and exact round trips of number texts."""

from __future__ import annotations

import datetime as dt

import pytest

from aquaflow.plans import serving, monitoring, reports, reports_sql
from tests.compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("name,sql", [("house_incident_lines", reports_sql.HOUSE_INCIDENT_LINES),
                                      ("region_incident_lines", reports_sql.REGION_INCIDENT_LINES)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(reports, name)(spark, data_dir), duck_rows(data_dir, sql))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reading_lines_round_trip(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    hours = {}
    for r in monitoring.house_recent_hours(spark, data_dir).collect():
        hours.setdefault(r.id_house, []).append(r)
    texts = {r.id_house: r for r in reports.reading_lines(spark, data_dir).collect()}
    assert set(texts) == set(hours)
    for house, rows in hours.items():
        rows.sort(key=lambda r: r.time_1hour, reverse=True)
        lines = texts[house].text.split("\n")
        assert texts[house].n_lines == len(rows) == len(lines)
        for row, line in zip(rows, lines):
            stamp, _, rest = line[2:].partition(": ")
            assert line.startswith("- ") and dt.datetime.fromisoformat(stamp) == row.time_1hour
            pairs = dict(p.split(": ") for p in rest.split(", ")) if rest else {}
            expect = {k: v for k, v in (("water_cold", row.water_cold), ("water_hot", row.water_hot)) if v is not None}
            assert set(pairs) == set(expect)
            for k, v in pairs.items():
                assert "." in v and "e" not in v.lower() and float(v) == expect[k]
                assert len(v.rstrip("0")) <= len(repr(expect[k]).rstrip("0")) + 1


def test_context_texts(spark, sf001):
    houses = reports.house_context_text(spark, sf001).collect()
    assert len({r.id_house for r in houses}) == len(houses) > 0
    assert all(r.text.startswith("Адрес: ") and "История инцидентов:" in r.text for r in houses)
    region = reports.region_context_text(spark, sf001).collect()
    counters = serving.region_counters(spark, sf001).first()
    assert len(region) == 1 and f"наблюдением — {counters.total_houses}." in region[0].text
    assert f"Тревога: {counters.red}; внимание: {counters.yellow}; норма: {counters.green}. Открытых работ: {counters.in_work}." in region[0].text
    assert all(r.line in region[0].text for r in serving.problem_houses_a(spark, sf001).collect())
