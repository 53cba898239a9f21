"""Plain-SQL statements of the report-text jobs (DuckDB dialect)."""

from aquaflow.plans.monitoring_sql import INCIDENT_EVENTS, TOP_RECENT_INCIDENTS

HOUSE_INCIDENT_LINES = f"""
WITH e AS ({INCIDENT_EVENTS}),
l AS (
  SELECT id_house, time_5min,
    '- ' || strftime(time_5min, '%d/%m %H:%M') || ': ' || CASE type_incdnt WHEN 1 THEN 'Инцидент' ELSE 'Предупреждение' END
    || ' (Изменение: ' || coalesce(printf('%.2f', diffr_prcnt_1h) || '%', 'N/A') || ') - '
    || CASE WHEN comment_incdnt IS NULL OR comment_incdnt = '' THEN 'Комментарий отсутствует' ELSE comment_incdnt END AS line
  FROM e WHERE type_incdnt IN (1, 3)
    AND time_5min BETWEEN TIMESTAMP '2026-03-20 12:00:00' - INTERVAL 720 HOUR AND TIMESTAMP '2026-03-20 12:00:00'),
a AS (SELECT id_house, count(*) AS n, string_agg(line, chr(10) ORDER BY time_5min DESC) AS text FROM l GROUP BY id_house)
SELECT r.id_house, coalesce(a.n, 0) AS n_events,
       coalesce(a.text, 'Нет данных об инцидентах за последние 24 часа.') AS text
FROM (SELECT DISTINCT id_house FROM house_registry) r LEFT JOIN a ON a.id_house = r.id_house
"""

REGION_INCIDENT_LINES = f"""
WITH t AS ({TOP_RECENT_INCIDENTS})
SELECT coalesce(string_agg('- ' || address || ' (' || time_str || '): ' || type_incdnt_str || ' - '
         || CASE WHEN comment_incdnt IS NULL OR comment_incdnt = '' THEN 'Комментарий отсутствует' ELSE comment_incdnt END,
         chr(10) ORDER BY rank),
         'Нет данных о последних инцидентах или предупреждениях за последние 24 часа.') AS text,
       CAST(count(*) AS INTEGER) AS n_lines
FROM t
"""
