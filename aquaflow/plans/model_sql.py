"""Plain-SQL statements of the retraining-log jobs (DuckDB dialect)."""

RETRAIN_LOG_APPEND = """
SELECT model_name, date_relearn, status_relearn FROM retrain_log
UNION ALL SELECT 'model_20260320_123456', DATE '2026-03-20', 'started'
"""

RETRAIN_HISTORY = """
SELECT CAST(row_number() OVER (ORDER BY date_relearn DESC NULLS FIRST, model_name ASC NULLS FIRST,
                                        status_relearn ASC NULLS FIRST) - 1 AS INTEGER) AS id,
       strftime(date_relearn, '%Y-%m-%d') AS date, model_name, status_relearn
FROM retrain_log
"""

RETRAIN_OVERVIEW = """
SELECT model_name, count(*) AS n_runs, count(*) FILTER (status_relearn = 'success') AS n_success,
       count(*) FILTER (status_relearn = 'failed') AS n_failed,
       coalesce(strftime(max(date_relearn) FILTER (status_relearn = 'success'), '%d.%m.%Y'), 'Не указана') AS last_success
FROM retrain_log GROUP BY model_name
"""
