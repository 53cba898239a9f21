"""Plain-SQL statements of the serving jobs (DuckDB dialect)."""

_JOINED = "house_status s JOIN house_registry r ON r.id_house = s.id_house"

_ADDRESS = """CASE WHEN r.simple_address IS NOT NULL AND r.simple_address <> '' THEN r.simple_address
            WHEN r.address IS NOT NULL AND r.address <> '' THEN r.address ELSE '{fallback}' END"""

DASHBOARD_COUNTERS = """
SELECT count(*) FILTER (WHERE house_health = 'Red') AS red,
       count(*) FILTER (WHERE house_health = 'Yellow') AS yellow,
       count(*) FILTER (WHERE house_health = 'Green') AS green,
       count(*) FILTER (WHERE status_incident IN ('New', 'Work', 'Repair')) AS in_work,
       count(*) FILTER (WHERE house_health IN ('Red', 'Yellow')) AS total_current_failures,
       count(*) FILTER (WHERE status_incident IN ('Work', 'Repair')) AS processed_current,
       CAST(7 AS INTEGER) AS period_days
FROM house_status
"""

REGION_COUNTERS = f"""
SELECT count(*) AS total_houses,
       count(*) FILTER (WHERE s.house_health = 'Red') AS red,
       count(*) FILTER (WHERE s.house_health = 'Yellow') AS yellow,
       count(*) FILTER (WHERE s.house_health = 'Green') AS green,
       count(*) FILTER (WHERE s.status_incident IN ('New', 'Work', 'Repair')) AS in_work
FROM {_JOINED}
"""

_LIST = f"""
SELECT CAST(s.id_house AS VARCHAR) AS house_id, CAST(s.unom AS VARCHAR) AS unom,
       {_ADDRESS.format(fallback='Адрес не указан')} AS address,
       'Кленовая Роща' AS region,
       CASE WHEN s.status_incident IN ('New', 'Work', 'Repair') THEN 'in_work'
            WHEN s.house_health = 'Red' THEN 'red' WHEN s.house_health = 'Yellow' THEN 'yellow'
            ELSE 'green' END AS status,
       CASE WHEN s.status_incident IS NULL THEN 'Статус не задан' WHEN s.status_incident = 'New' THEN 'Новый'
            WHEN s.status_incident = 'Work' THEN 'В работе' WHEN s.status_incident = 'Repair' THEN 'В ремонте'
            WHEN s.status_incident = 'Resolved' THEN 'Решен' ELSE 'В работе' END AS incident_status
FROM {_JOINED}
"""

HOUSE_LIST = _LIST

HOUSE_LIST_BY_COLOUR = _LIST + " WHERE s.house_health = 'Red' AND s.status_incident = 'Work'"

HOUSE_LIST_SEARCH = _LIST + " WHERE r.simple_address ILIKE '%янтарн%' OR r.address ILIKE '%янтарн%'"

PROBLEM_HOUSES_A = f"""
WITH p AS (
  SELECT s.id_house,
    {_ADDRESS.format(fallback='Адрес неизвестен')} || ' (УНОМ: ' || coalesce(CAST(s.unom AS VARCHAR), 'None') || ') — '
      || CASE WHEN s.house_health = 'Red' THEN 'Критический инцидент' ELSE 'Предупреждение' END
      || ', инцидент: ' || CASE WHEN s.status_incident IS NULL OR s.status_incident = '' THEN 'Статус не задан'
                               ELSE s.status_incident END AS line
  FROM {_JOINED}
  WHERE s.house_health IN ('Red', 'Yellow') OR s.status_incident IN ('New', 'Work', 'Repair'))
SELECT CAST(row_number() OVER (ORDER BY id_house) AS INTEGER) AS position, id_house, line,
       (SELECT count(*) FROM p) AS total
FROM p ORDER BY id_house LIMIT 100
"""

PROBLEM_HOUSES_B = f"""
WITH p AS (
  SELECT s.id_house,
    {_ADDRESS.format(fallback='None')} || ' - '
      || CASE WHEN s.house_health = 'Red' THEN 'Критический инцидент'
              WHEN s.house_health = 'Yellow' THEN 'Предупреждение' ELSE 'Норма' END
      || ' (' || CASE WHEN s.status_incident IS NULL OR s.status_incident = '' THEN 'Статус не задан'
                      ELSE s.status_incident END || ')' AS line
  FROM {_JOINED}
  WHERE s.house_health IN ('Red', 'Yellow') OR s.status_incident IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY id_house) AS INTEGER) AS position, id_house, line,
       (SELECT count(*) FROM p) AS total_problem_houses
FROM p ORDER BY id_house LIMIT 100
"""

HOUSE_CARD = f"""
SELECT s.id_house, CAST(s.unom AS VARCHAR) AS unom, {_ADDRESS.format(fallback='Адрес не указан')} AS address,
       r.address AS full_address, r.n_fias, r.nreg, s.house_health,
       CASE WHEN s.status_incident IN ('New', 'Work', 'Repair') THEN 'in_work'
            WHEN s.house_health = 'Red' THEN 'red' WHEN s.house_health = 'Yellow' THEN 'yellow'
            ELSE 'green' END AS colour,
       CASE WHEN s.status_incident = 'New' THEN 'Новый' WHEN s.status_incident = 'Work' THEN 'В работе'
            WHEN s.status_incident = 'Repair' THEN 'В ремонте' WHEN s.status_incident = 'Resolved' THEN 'Решен'
            ELSE 'Статус не задан' END AS incident_label
FROM {_JOINED}
"""

HOUSE_OPTIONS = """
SELECT CAST(row_number() OVER (ORDER BY simple_address COLLATE "C" ASC NULLS LAST, unom ASC NULLS LAST, id_house)
            AS INTEGER) AS position, id_house, unom, simple_address
FROM house_registry
"""

OPTION_SEARCH = f"""
SELECT * FROM ({HOUSE_OPTIONS}) o
WHERE contains(lower(simple_address), lower('ЯНТАР')) OR contains(CAST(unom AS VARCHAR), 'ЯНТАР')
"""
