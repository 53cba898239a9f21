"""Plain-SQL statements of the command jobs (DuckDB dialect, JSON functions)."""

from aquaflow.plans import monitoring_sql

_FALSY = """(json_type(payload, '$.{k}') IS NULL OR json_type(payload, '$.{k}') = 'NULL'
   OR (json_type(payload, '$.{k}') = 'VARCHAR' AND payload->>'$.{k}' = '')
   OR (json_type(payload, '$.{k}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(payload->>'$.{k}' AS DOUBLE) = 0)
   OR (json_type(payload, '$.{k}') = 'BOOLEAN' AND payload->>'$.{k}' = 'false')
   OR (json_type(payload, '$.{k}') = 'ARRAY' AND json_array_length(payload, '$.{k}') = 0)
   OR (json_type(payload, '$.{k}') = 'OBJECT' AND len(json_keys(payload, '$.{k}')) = 0))"""

_INT_TEXT = "regexp_matches({x}, '^\\s*[+-]?[0-9]+\\s*$')"

STATUS_COMMAND_VALIDATION = f"""
WITH c AS (SELECT DISTINCT ON (command_id) command_id, received_at, route, house_ref,
                  CASE WHEN json_valid(payload) THEN payload END AS payload
           FROM status_commands ORDER BY command_id),
o AS (SELECT *, coalesce(json_type(payload) = 'OBJECT', false) AS is_obj FROM c),
p AS (
  SELECT *,
    CASE WHEN route = 'create' AND is_obj THEN
           CASE WHEN json_type(payload, '$.id_house') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(payload->>'$.id_house' AS BIGINT)
                WHEN json_type(payload, '$.id_house') = 'VARCHAR' AND {_INT_TEXT.format(x="payload->>'$.id_house'")}
                  THEN TRY_CAST(trim(payload->>'$.id_house') AS BIGINT) END
         WHEN route = 'patch' AND {_INT_TEXT.format(x='house_ref')} THEN TRY_CAST(trim(house_ref) AS BIGINT)
    END AS pid
  FROM o),
r AS (
  SELECT p.*,
    CASE WHEN NOT is_obj THEN 'bad_json'
         WHEN route = 'create' AND ({_FALSY.format(k='id_house')} OR {_FALSY.format(k='status_incident')}
                                    OR {_FALSY.format(k='house_health')}) THEN 'missing_field'
         WHEN route = 'patch' AND pid IS NULL THEN 'bad_id'
         WHEN route = 'create' AND pid IS NULL THEN 'bad_id'
         WHEN route NOT IN ('create', 'patch') THEN 'bad_route'
         WHEN pid NOT IN (SELECT id_house FROM house_registry) THEN 'unknown_house' END AS reason
  FROM p)
SELECT command_id, received_at, route, pid AS id_house,
  CASE WHEN route = 'create' THEN is_obj ELSE is_obj AND json_type(payload, '$.incident_status') IS NOT NULL END AS set_status,
  CASE WHEN route = 'create' THEN is_obj ELSE is_obj AND json_type(payload, '$.house_health') IS NOT NULL END AS set_health,
  CASE WHEN is_obj AND route = 'create' THEN payload->>'$.status_incident'
       WHEN is_obj AND route = 'patch' THEN payload->>'$.incident_status' END AS status_incident,
  CASE WHEN is_obj THEN payload->>'$.house_health' END AS house_health,
  reason IS NULL AS accepted, reason
FROM r
"""

INCIDENT_UPSERT = f"""
WITH v AS ({STATUS_COMMAND_VALIDATION}),
l AS (SELECT * FROM v WHERE accepted AND route = 'create'
      QUALIFY row_number() OVER (PARTITION BY id_house ORDER BY received_at DESC, command_id DESC) = 1)
SELECT coalesce(s.id_house, l.id_house) AS id_house,
       CASE WHEN l.id_house IS NOT NULL THEN r.unom ELSE s.unom END AS unom,
       CASE WHEN l.id_house IS NOT NULL THEN l.status_incident ELSE s.status_incident END AS status_incident,
       CASE WHEN l.id_house IS NOT NULL THEN l.house_health ELSE s.house_health END AS house_health
FROM house_status s FULL OUTER JOIN l ON l.id_house = s.id_house
LEFT JOIN house_registry r ON r.id_house = l.id_house
"""

STATUS_SAVE_RULE = f"""
WITH v AS ({STATUS_COMMAND_VALIDATION}),
m AS (
  SELECT command_id, id_house,
    CASE house_health WHEN 'red' THEN 'Red' WHEN 'yellow' THEN 'Yellow' WHEN 'green' THEN 'Green' END AS h,
    CASE status_incident WHEN 'Новый' THEN 'New' WHEN 'В работе' THEN 'Work' WHEN 'В ремонте' THEN 'Repair'
                         WHEN 'Решен' THEN 'Resolved' END AS s,
    coalesce(status_incident = 'Решен' OR house_health = 'green', false) AS force
  FROM v WHERE accepted)
SELECT command_id, id_house, CASE WHEN force THEN 'Green' ELSE h END AS health_out,
       CASE WHEN force THEN 'Resolved' ELSE s END AS status_out
FROM m
"""

INCIDENT_RESPONSE = f"""
WITH ev AS ({monitoring_sql.INCIDENT_EVENTS}), v AS (SELECT * FROM ({STATUS_COMMAND_VALIDATION}) WHERE accepted),
applied AS (SELECT * FROM v WHERE set_status AND status_incident IN ('New', 'Work', 'Repair') AND (route = 'create'
    OR id_house IN (SELECT id_house FROM house_status)
    OR EXISTS (FROM v c WHERE c.route = 'create' AND c.id_house = v.id_house AND (c.received_at, c.command_id) < (v.received_at, v.command_id)))),
s AS (SELECT id_house, time_5min AS start_time, lead(time_5min) OVER (PARTITION BY id_house ORDER BY time_5min) AS until,
        (SELECT min(time_5min) FROM ev e WHERE e.id_house = ev.id_house AND e.time_5min > ev.time_5min AND e.type_incdnt = 2) AS end_time
      FROM ev WHERE type_incdnt = 1),
r AS (SELECT s.id_house, start_time, a.*, row_number() OVER (PARTITION BY s.id_house, start_time ORDER BY received_at, command_id) AS k
      FROM s JOIN applied a ON a.id_house = s.id_house AND received_at >= start_time AND (until IS NULL OR received_at < until))
SELECT s.id_house, s.start_time, end_time, command_id, status_incident, received_at AS response_time,
       date_diff('microsecond', s.start_time, received_at) / 60e6 AS minutes
FROM s LEFT JOIN r ON r.id_house = s.id_house AND r.start_time = s.start_time AND k = 1
"""
