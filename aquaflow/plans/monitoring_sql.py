"""Plain-SQL statements of the monitoring jobs, for cross-checking them on
another SQL engine (written for DuckDB) over the raw tables registered as
views under their table names.

Each constant computes exactly what the job of the same name returns; the
tests compare the two.  Threshold tests use exact sums in whole units of
1e-9 m³ and cross-multiplication, as the jobs do.
"""

# Current row per meter and interval, then the building sum.
HOUSE_SERIES = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY meter_id, time_5min
    ORDER BY received_at DESC, water_consumption DESC NULLS LAST,
             water_hot DESC NULLS LAST, id_house DESC) AS rk
  FROM water_readings)
SELECT id_house, time_5min,
       sum(CAST(round_even(water_consumption * 1e9, 0) AS BIGINT)) / 1e9 AS water_consumption,
       sum(CAST(round_even(water_hot * 1e9, 0) AS BIGINT)) / 1e9 AS water_hot,
       count(*) AS n_meters
FROM ranked WHERE rk = 1
GROUP BY id_house, time_5min
"""

COLD_HOT_DIFF_5MIN = f"""
WITH s AS ({HOUSE_SERIES})
SELECT id_house, time_5min,
       coalesce(water_consumption, 0) - coalesce(water_hot, 0) AS diffr_cldht,
       CASE WHEN water_consumption > 0.01 THEN (water_consumption - water_hot) / water_consumption
            WHEN water_consumption IS NULL THEN 0.1 ELSE 0.0 END AS diffr_ratio
FROM s
"""

HOURLY_ROLLUP = f"""
WITH s AS ({HOUSE_SERIES})
SELECT id_house, date_trunc('hour', time_5min) AS time_1hour,
       sum(CAST(round_even(water_consumption * 1e9, 0) AS BIGINT)) / 1e9 AS water_cold,
       sum(CAST(round_even(water_hot * 1e9, 0) AS BIGINT)) / 1e9 AS water_hot,
       count(*) AS n_readings
FROM s GROUP BY id_house, date_trunc('hour', time_5min)
"""

HOURLY_DIFF = f"""
WITH h AS ({HOURLY_ROLLUP})
SELECT id_house, time_1hour, water_cold - water_hot AS diffr_cldht,
       CASE WHEN water_cold > 0.05 THEN (water_cold - water_hot) / water_cold
            WHEN water_cold IS NULL THEN 0.1 ELSE 0.0 END AS diffr_ratio
FROM h
"""

HOURLY_ON_THE_HOUR_OVERRIDE = f"""
WITH s AS ({HOUSE_SERIES}), h AS ({HOURLY_ROLLUP})
SELECT h.id_house, h.time_1hour,
       CASE WHEN s.id_house IS NOT NULL THEN s.water_consumption ELSE h.water_cold END AS water_cold,
       CASE WHEN s.id_house IS NOT NULL THEN s.water_hot ELSE h.water_hot END AS water_hot,
       s.id_house IS NOT NULL AS overridden
FROM h LEFT JOIN s ON s.id_house = h.id_house AND s.time_5min = h.time_1hour
"""

_FLAGS_ALL = f"""
WITH s AS ({HOUSE_SERIES}),
d AS (
  SELECT id_house, time_5min, water_consumption, water_hot,
         CAST(round_even(water_consumption * 1e9, 0) AS BIGINT) AS c, CAST(round_even(water_hot * 1e9, 0) AS BIGINT) AS h
  FROM s),
f5 AS (
  SELECT *,
    CASE WHEN c > 10000000 THEN (abs(c - h) / 1e9) / water_consumption ELSE 0.0 END AS diffr_prcnt_5min,
    CASE WHEN c > 10000000 AND abs(c - h) * 10 > c THEN 1 ELSE 0 END AS fl_incident_5min
  FROM d),
w AS (
  SELECT *,
    sum(c) OVER win AS c1h, sum(h) OVER win AS h1h,
    sum(fl_incident_5min) OVER win AS cnt_incident_5min_1h
  FROM f5 WINDOW win AS (PARTITION BY id_house ORDER BY time_5min ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)),
f1 AS (
  SELECT *,
    c1h / 1e9 AS water_col_1h, h1h / 1e9 AS water_hot_1h,
    abs(c1h - h1h) / 1e9 AS diffr_water_1h,
    CASE WHEN c1h > 50000000 THEN (abs(c1h - h1h) / 1e9) / (c1h / 1e9) ELSE 0.0 END AS diffr_prcnt_1h,
    CASE WHEN c1h > 50000000 AND abs(c1h - h1h) * 10 > c1h THEN 1 ELSE 0 END AS fl_incident_1h
  FROM w)
SELECT id_house, time_5min, water_consumption, water_hot, diffr_prcnt_5min, fl_incident_5min,
       CAST(cnt_incident_5min_1h AS BIGINT) AS cnt_incident_5min_1h,
       water_col_1h, water_hot_1h, diffr_water_1h, diffr_prcnt_1h, fl_incident_1h,
       lag(fl_incident_1h) OVER (PARTITION BY id_house ORDER BY time_5min) AS prev_fl_incident_1h
FROM f1
"""

INCIDENT_FLAGS = f"""
SELECT * FROM ({_FLAGS_ALL}) a
WHERE fl_incident_5min = 1 OR fl_incident_1h = 1 OR (fl_incident_1h = 0 AND prev_fl_incident_1h = 1)
"""

INCIDENT_EVENTS = f"""
WITH r AS ({INCIDENT_FLAGS}),
p AS (
  SELECT *, lag(fl_incident_5min) OVER (PARTITION BY id_house ORDER BY time_5min) AS prev5 FROM r),
t AS (
  SELECT *, CASE WHEN fl_incident_1h = 1 AND coalesce(prev_fl_incident_1h, 0) = 0 THEN 1
                 WHEN fl_incident_1h = 0 AND prev_fl_incident_1h = 1 THEN 2
                 WHEN fl_incident_5min = 1 AND prev5 = 0 THEN 3 END AS type_incdnt
  FROM p)
SELECT id_house, time_5min, diffr_prcnt_1h, type_incdnt,
       CASE type_incdnt
         WHEN 1 THEN 'Инцидент: отклонение ХВС-ГВС за 1 час на'
                     || lpad(CAST(CAST(round(diffr_prcnt_1h * 100) AS BIGINT) AS VARCHAR), 4, ' ') || '%'
         WHEN 2 THEN 'Отклонения за 1 час нет'
         WHEN 3 THEN 'Предупреждение: отклонение ХВС-ГВС за 5 мин' END AS comment_incdnt
FROM t WHERE type_incdnt IS NOT NULL
"""

_AS_OF = "TIMESTAMP '2026-03-20 12:00:00'"

TRAFFIC_LIGHT = f"""
WITH e AS ({INCIDENT_EVENTS}),
a AS (
  SELECT id_house,
    count(*) FILTER (WHERE type_incdnt = 1 AND time_5min BETWEEN {_AS_OF} - INTERVAL 24 HOUR AND {_AS_OF}) AS n1,
    count(*) FILTER (WHERE type_incdnt = 3 AND time_5min BETWEEN {_AS_OF} - INTERVAL 24 HOUR AND {_AS_OF}) AS n3,
    max(time_5min) FILTER (WHERE type_incdnt = 1 AND time_5min BETWEEN {_AS_OF} - INTERVAL 120 HOUR AND {_AS_OF}) AS last1,
    max(time_5min) FILTER (WHERE type_incdnt = 2 AND time_5min BETWEEN {_AS_OF} - INTERVAL 120 HOUR AND {_AS_OF}) AS last2
  FROM e GROUP BY id_house)
SELECT r.id_house, r.unom,
  CASE WHEN a.last1 > a.last2 OR (a.last1 IS NOT NULL AND a.last2 IS NULL) THEN 'Red'
       WHEN coalesce(a.n1, 0) >= 3 OR coalesce(a.n3, 0) >= 29 THEN 'Yellow'
       ELSE 'Green' END AS house_health,
  CAST(NULL AS VARCHAR) AS status_incident
FROM house_registry r LEFT JOIN a ON a.id_house = r.id_house
"""

TRAFFIC_LIGHT_COUNTS = f"""
WITH t AS ({TRAFFIC_LIGHT})
SELECT c.house_health, count(t.id_house) AS n_houses
FROM (VALUES ('Red'), ('Yellow'), ('Green')) c(house_health)
LEFT JOIN t ON t.house_health = c.house_health
GROUP BY c.house_health
"""

# Brute force over every building and hour.
TRAFFIC_LIGHT_TIMELINE = f"""
WITH e AS ({INCIDENT_EVENTS}),
hrs AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-02 01:00:00', TIMESTAMP '2026-03-23 00:00:00',
                                      INTERVAL 1 HOUR)) AS t),
grid AS (SELECT r.id_house, hrs.t FROM house_registry r, hrs),
a AS (
  SELECT g.id_house, g.t,
    count(*) FILTER (WHERE e.type_incdnt = 1 AND e.time_5min >= g.t - INTERVAL 24 HOUR) AS n1,
    count(*) FILTER (WHERE e.type_incdnt = 3 AND e.time_5min >= g.t - INTERVAL 24 HOUR) AS n3,
    max(e.time_5min) FILTER (WHERE e.type_incdnt = 1) AS last1,
    max(e.time_5min) FILTER (WHERE e.type_incdnt = 2) AS last2
  FROM grid g LEFT JOIN e ON e.id_house = g.id_house
       AND e.time_5min BETWEEN g.t - INTERVAL 120 HOUR AND g.t
  GROUP BY g.id_house, g.t),
c AS (
  SELECT id_house, t,
    CASE WHEN last1 > last2 OR (last1 IS NOT NULL AND last2 IS NULL) THEN 'Red'
         WHEN n1 >= 3 OR n3 >= 29 THEN 'Yellow' ELSE 'Green' END AS h
  FROM a),
l AS (
  SELECT id_house, t, h, coalesce(lag(h) OVER (PARTITION BY id_house ORDER BY t), 'Green') AS p FROM c)
SELECT id_house, t AS as_of, h AS house_health, p AS previous_health FROM l WHERE h <> p
"""

DAILY_INCIDENT_HISTORY = f"""
WITH e AS ({INCIDENT_EVENTS}), tl AS ({TRAFFIC_LIGHT}),
days AS (SELECT CAST(DATE '2026-03-20' - CAST(k AS INTEGER) AS TIMESTAMP) AS d FROM range(1, 31) r(k)),
types AS (SELECT * FROM (VALUES ('critical', 1), ('warning', 3)) v(incident_type, code)),
past AS (
  SELECT days.d AS incident_date, types.incident_type,
         (SELECT count(*) FROM e WHERE e.type_incdnt = types.code
            AND e.time_5min >= days.d AND e.time_5min < days.d + INTERVAL 1 DAY) AS incident_count
  FROM days, types)
SELECT * FROM past
UNION ALL SELECT TIMESTAMP '2026-03-20 00:00:00', 'critical', (SELECT count(*) FROM tl WHERE house_health = 'Red')
UNION ALL SELECT TIMESTAMP '2026-03-20 00:00:00', 'warning', (SELECT count(*) FROM tl WHERE house_health = 'Yellow')
"""

EVENTS_PER_HOUSE_TYPE = f"""
WITH e AS ({INCIDENT_EVENTS})
SELECT id_house, type_incdnt, count(*) AS n_events, min(time_5min) AS first_time, max(time_5min) AS last_time
FROM e GROUP BY id_house, type_incdnt
"""

TOP_RECENT_INCIDENTS = f"""
WITH e AS ({INCIDENT_EVENTS}),
j AS (
  SELECT e.*, r.simple_address FROM e JOIN house_registry r ON r.id_house = e.id_house
  WHERE e.type_incdnt IN (1, 3) AND e.time_5min BETWEEN {_AS_OF} - INTERVAL 24 HOUR AND {_AS_OF}
  ORDER BY e.time_5min DESC, e.id_house ASC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY time_5min DESC, id_house ASC) AS INTEGER) AS rank, id_house,
       CASE WHEN simple_address IS NULL OR simple_address = '' THEN 'Адрес не указан' ELSE simple_address END AS address,
       strftime(time_5min, '%d/%m %H:%M') AS time_str, diffr_prcnt_1h AS change_1h_percent, type_incdnt,
       CASE type_incdnt WHEN 1 THEN 'Инцидент' WHEN 3 THEN 'Предупреждение' END AS type_incdnt_str,
       comment_incdnt
FROM j
"""

INCIDENT_SUMMARY = f"""
WITH e AS ({INCIDENT_EVENTS}),
j AS (
  SELECT e.* FROM e JOIN house_registry r ON r.id_house = e.id_house
  WHERE e.type_incdnt IN (1, 3) AND e.time_5min BETWEEN {_AS_OF} - INTERVAL 24 HOUR AND {_AS_OF}
  ORDER BY e.time_5min DESC, e.id_house ASC LIMIT 10),
a AS (SELECT count(*) AS total, count(*) FILTER (WHERE type_incdnt = 1) AS incident_count,
             count(*) FILTER (WHERE type_incdnt = 3) AS warning_count, max(time_5min) AS latest_time FROM j)
SELECT total, incident_count, warning_count, latest_time,
  'Всего инцидентов и предупреждений за последние 24 ч: ' || total || '. Инциденты (1): ' || incident_count
  || ', Предупреждения (3): ' || warning_count || '. Последний инцидент/предупреждение: '
  || coalesce(strftime(latest_time, '%d/%m %H:%M'), 'Нет данных') || '.' AS summary
FROM a
"""

HOUSE_RECENT_HOURS = f"""
WITH h AS ({HOURLY_ROLLUP}), d AS ({HOURLY_DIFF}),
j AS (SELECT h.id_house, h.time_1hour, h.water_cold, h.water_hot, d.diffr_ratio,
             row_number() OVER (PARTITION BY h.id_house ORDER BY h.time_1hour DESC) AS rk
      FROM h JOIN d USING (id_house, time_1hour))
SELECT id_house, CAST(rk AS INTEGER) AS rank, time_1hour, water_cold, water_hot, diffr_ratio FROM j WHERE rk <= 24
"""

HOUSE_DAY_READINGS = f"""
SELECT * FROM ({HOUSE_SERIES}) s
WHERE id_house = 1500000 AND time_5min >= TIMESTAMP '2026-03-10 00:00:00' AND time_5min < TIMESTAMP '2026-03-11 00:00:00'
"""

INCIDENT_DURATIONS = f"""
WITH e AS ({INCIDENT_EVENTS}),
l AS (SELECT id_house, time_5min, type_incdnt, diffr_prcnt_1h,
             lead(type_incdnt) OVER w AS nt, lead(time_5min) OVER w AS ntime
      FROM e WHERE type_incdnt IN (1, 2) WINDOW w AS (PARTITION BY id_house ORDER BY time_5min))
SELECT id_house, time_5min AS started_at, CASE WHEN nt = 2 THEN ntime END AS ended_at,
       CASE WHEN nt = 2 THEN date_diff('microsecond', time_5min, ntime) / 3600000000.0 END AS duration_hours,
       diffr_prcnt_1h AS start_change_1h
FROM l WHERE type_incdnt = 1
"""

INCIDENT_REPAIR_TIME = f"""
WITH d AS ({INCIDENT_DURATIONS})
SELECT id_house, date_trunc('month', started_at) AS month, count(*) AS n_incidents,
       count(*) FILTER (WHERE ended_at IS NULL) AS n_open,
       median(duration_hours) AS median_hours, max(duration_hours) AS max_hours
FROM d GROUP BY id_house, date_trunc('month', started_at)
"""

# Brute force: every building's colour at each day's closing midnight.
HOUSE_HEALTH_SHARE = f"""
WITH e AS ({INCIDENT_EVENTS}),
days AS (SELECT unnest(generate_series(DATE '2026-03-02', DATE '2026-03-22', INTERVAL 1 DAY))::DATE AS day),
grid AS (SELECT r.id_house, d.day, CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY AS t
         FROM (SELECT DISTINCT id_house FROM house_registry) r, days d),
a AS (
  SELECT g.id_house, g.day,
    count(*) FILTER (WHERE e.type_incdnt = 1 AND e.time_5min >= g.t - INTERVAL 24 HOUR) AS n1,
    count(*) FILTER (WHERE e.type_incdnt = 3 AND e.time_5min >= g.t - INTERVAL 24 HOUR) AS n3,
    max(e.time_5min) FILTER (WHERE e.type_incdnt = 1) AS last1,
    max(e.time_5min) FILTER (WHERE e.type_incdnt = 2) AS last2
  FROM grid g LEFT JOIN e ON e.id_house = g.id_house AND e.time_5min BETWEEN g.t - INTERVAL 120 HOUR AND g.t
  GROUP BY g.id_house, g.day),
c AS (SELECT day, CASE WHEN last1 > last2 OR (last1 IS NOT NULL AND last2 IS NULL) THEN 'Red'
                       WHEN n1 >= 3 OR n3 >= 29 THEN 'Yellow' ELSE 'Green' END AS h FROM a),
k AS (SELECT day, count(*) FILTER (WHERE h = 'Red') AS n_red, count(*) FILTER (WHERE h = 'Yellow') AS n_yellow,
             count(*) FILTER (WHERE h = 'Green') AS n_green FROM c GROUP BY day)
SELECT day, n_red, n_yellow, n_green,
       n_red / (n_red + n_yellow + n_green) AS share_red, n_yellow / (n_red + n_yellow + n_green) AS share_yellow,
       n_green / (n_red + n_yellow + n_green) AS share_green
FROM k
"""

MONITORING_BATCH_RUN = TRAFFIC_LIGHT

LEAK_VOLUME_DAILY = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY meter_id, time_5min
    ORDER BY received_at DESC, water_consumption DESC NULLS LAST,
             water_hot DESC NULLS LAST, id_house DESC) AS rk
  FROM water_readings),
d AS (
  SELECT CAST(time_5min AS DATE) AS day,
         sum(CAST(round_even(water_consumption * 1e9, 0) AS BIGINT) - CAST(round_even(water_hot * 1e9, 0) AS BIGINT)) / 1e9 AS leak_m3
  FROM ranked WHERE rk = 1 AND water_consumption IS NOT NULL AND water_hot IS NOT NULL GROUP BY 1),
g AS (
  SELECT d.day, d.leak_m3, 100 * (d.leak_m3 - p.leak_m3) / p.leak_m3 AS growth_pct
  FROM d LEFT JOIN d p ON p.day = d.day - 1 AND p.leak_m3 >= 0.001)
SELECT day, leak_m3, growth_pct, coalesce(printf('%.1f', leak_m3), '—') AS leak_text,
       coalesce(printf('%.1f', growth_pct), '—') AS growth_text
FROM g
"""

_KNOWN_EVENTS = INCIDENT_EVENTS.replace(
    "FROM water_readings", "FROM (SELECT * FROM water_readings WHERE received_at <= TIMESTAMP '2026-03-20 12:00:00')")

INCIDENT_REVISIONS = f"""
WITH k AS (SELECT * FROM ({_KNOWN_EVENTS}) x WHERE time_5min <= TIMESTAMP '2026-03-20 12:00:00'),
f AS (SELECT * FROM ({INCIDENT_EVENTS}) x WHERE time_5min <= TIMESTAMP '2026-03-20 12:00:00')
SELECT id_house, time_5min, k.type_incdnt AS type_known, f.type_incdnt AS type_final,
       CASE WHEN f.type_incdnt IS NULL THEN 'retracted' WHEN k.type_incdnt IS NULL THEN 'added'
            WHEN k.type_incdnt = f.type_incdnt THEN 'confirmed' ELSE 'retyped' END AS revision
FROM k FULL JOIN f USING (id_house, time_5min)
"""

TEST_STAND_COPY = f"""
WITH s AS (SELECT id_house, min(id_house) OVER (PARTITION BY unom) AS donor_id FROM house_registry),
h AS ({HOURLY_ROLLUP})
SELECT s.id_house, h.time_1hour, s.donor_id, h.water_cold, h.water_hot
FROM s JOIN h ON h.id_house = s.donor_id WHERE s.id_house != s.donor_id
"""
