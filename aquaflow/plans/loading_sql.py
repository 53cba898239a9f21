"""Plain-SQL statements of the loading jobs (DuckDB dialect)."""

_N = "TRY_CAST(trim({c}) AS DECIMAL(38,10))"

_DATE = """CASE
  WHEN regexp_matches(trim({c}), '^(\\d{{1,2}})\\.(\\d{{1,2}})\\.(\\d{{4}}|\\d{{2}})(\\s+\\d{{1,2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?)?$') THEN
    CAST(try_strptime(printf('%04d-%02d-%02d',
      CASE WHEN length(regexp_extract(trim({c}), '^(\\d+)\\.(\\d+)\\.(\\d+)', 3)) = 2
           THEN CASE WHEN CAST(regexp_extract(trim({c}), '^(\\d+)\\.(\\d+)\\.(\\d+)', 3) AS INTEGER) >= 69
                     THEN 1900 ELSE 2000 END + CAST(regexp_extract(trim({c}), '^(\\d+)\\.(\\d+)\\.(\\d+)', 3) AS INTEGER)
           ELSE CAST(regexp_extract(trim({c}), '^(\\d+)\\.(\\d+)\\.(\\d+)', 3) AS INTEGER) END,
      CAST(regexp_extract(trim({c}), '^(\\d+)\\.(\\d+)\\.(\\d+)', 2) AS INTEGER),
      CAST(regexp_extract(trim({c}), '^(\\d+)\\.(\\d+)\\.(\\d+)', 1) AS INTEGER)), '%Y-%m-%d') AS DATE)
  WHEN regexp_matches(trim({c}), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN CAST(try_strptime(trim({c}), '%Y-%m-%d') AS DATE)
END"""

REGISTRY_IMPORT = f"""
WITH t AS (
  SELECT nullif(unom, '') AS unom, nullif(address, '') AS address, nullif(simple_address, '') AS simple_address,
         nullif(district, '') AS district, nullif(n_fias, '') AS n_fias, nullif(d_fias, '') AS d_fias,
         nullif(nreg, '') AS nreg, nullif(tdoc, '') AS tdoc, nullif(ndoc, '') AS ndoc, nullif(ddoc, '') AS ddoc,
         nullif(sostad, '') AS sostad, nullif(status, '') AS status, nullif(dreg, '') AS dreg,
         nullif(kladr, '') AS kladr, nullif(p90, '') AS p90, nullif(p91, '') AS p91
  FROM registry_raw)
SELECT TRY_CAST(trunc({_N.format(c='unom')}) AS BIGINT) AS unom, address, simple_address, district, n_fias,
       {_DATE.format(c='d_fias')} AS d_fias,
       CASE WHEN {_N.format(c='nreg')} IS NOT NULL AND {_N.format(c='nreg')} = floor({_N.format(c='nreg')})
            THEN CAST(CAST({_N.format(c='nreg')} AS DECIMAL(38,0)) AS VARCHAR) ELSE nreg END AS nreg,
       tdoc, ndoc, {_DATE.format(c='ddoc')} AS ddoc, sostad, status, {_DATE.format(c='dreg')} AS dreg,
       CASE WHEN {_N.format(c='kladr')} IS NOT NULL
            THEN CAST(CAST(round_even({_N.format(c='kladr')}, 0) AS DECIMAL(38,0)) AS VARCHAR) ELSE kladr END AS kladr,
       p90, p91
FROM t WHERE contains(lower(district), lower('Кленовая Роща'))
"""

READINGS_LOAD = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id, time_5min
              ORDER BY received_at DESC, water_consumption DESC NULLS LAST, water_hot DESC NULLS LAST,
                       id_house DESC) AS rk,
         count(*) OVER (PARTITION BY meter_id, time_5min) AS nrows
  FROM water_readings),
d AS (SELECT meter_id, time_5min, count(*) AS n_versions
      FROM (SELECT DISTINCT * FROM water_readings) x GROUP BY meter_id, time_5min)
SELECT v.meter_id, v.time_5min, v.id_house, v.water_consumption, v.water_hot, v.received_at, d.n_versions
FROM v JOIN d USING (meter_id, time_5min) WHERE v.rk = 1
"""

READINGS_PROFILE = """
SELECT count(*) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM water_readings) x) AS n_distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT meter_id, time_5min FROM water_readings) x) AS n_meter_intervals,
  (SELECT count(*) FROM (SELECT meter_id, time_5min FROM (SELECT DISTINCT * FROM water_readings) y
                         GROUP BY meter_id, time_5min HAVING count(*) > 1) x) AS n_corrected,
  count(DISTINCT id_house) AS n_houses, count(DISTINCT meter_id) AS n_meters,
  count(*) FILTER (WHERE water_consumption IS NULL) AS null_cold,
  count(*) FILTER (WHERE water_hot IS NULL) AS null_hot,
  count(*) FILTER (WHERE received_at > time_5min + INTERVAL 1 HOUR) AS n_late,
  min(time_5min) AS min_time, max(time_5min) AS max_time,
  count(*) FILTER (WHERE epoch_us(time_5min) % 300000000 <> 0) AS off_grid
FROM water_readings
"""

# Brute force: every grid point of every meter's span, checked for a reading.
READING_GAPS = """
WITH t AS (SELECT DISTINCT meter_id, time_5min FROM water_readings),
span AS (SELECT meter_id, min(time_5min) AS first_time, max(time_5min) AS last_time, count(*) AS n_present
         FROM t GROUP BY meter_id),
grid AS (SELECT s.meter_id, unnest(generate_series(s.first_time, s.last_time, INTERVAL 5 MINUTE)) AS g FROM span s),
miss AS (SELECT g.meter_id, g.g, t.time_5min IS NULL AS missing FROM grid g
         LEFT JOIN t ON t.meter_id = g.meter_id AND t.time_5min = g.g),
runs AS (SELECT meter_id, missing,
                row_number() OVER (PARTITION BY meter_id ORDER BY g)
                - row_number() OVER (PARTITION BY meter_id, missing ORDER BY g) AS grp FROM miss),
r AS (SELECT meter_id, count(*) AS len FROM runs WHERE missing GROUP BY meter_id, grp),
owner AS (SELECT meter_id, id_house FROM water_readings
          QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY received_at DESC, id_house ASC) = 1)
SELECT s.meter_id, o.id_house, s.first_time, s.last_time, s.n_present,
       coalesce((SELECT sum(len) FROM r WHERE r.meter_id = s.meter_id), 0)::BIGINT AS n_missing,
       coalesce((SELECT max(len) FROM r WHERE r.meter_id = s.meter_id), 0)::BIGINT AS longest_gap
FROM span s JOIN owner o USING (meter_id)
"""

METER_CONSTANT_RUNS = """
WITH cur AS (
  SELECT * FROM water_readings
  QUALIFY row_number() OVER (PARTITION BY meter_id, time_5min ORDER BY received_at DESC,
            water_consumption DESC NULLS LAST, water_hot DESC NULLS LAST, id_house DESC) = 1),
b AS (
  SELECT *, CASE WHEN water_consumption IS NOT NULL AND water_hot IS NOT NULL
                  AND water_consumption = lag(water_consumption) OVER w AND water_hot = lag(water_hot) OVER w
                  AND time_5min - lag(time_5min) OVER w = INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS brk
  FROM cur WINDOW w AS (PARTITION BY meter_id ORDER BY time_5min)),
r AS (SELECT *, sum(brk) OVER (PARTITION BY meter_id ORDER BY time_5min ROWS UNBOUNDED PRECEDING) AS run FROM b)
SELECT meter_id, arg_max(id_house, time_5min) AS id_house, min(time_5min) AS run_start, max(time_5min) AS run_end,
       count(*) AS n_intervals, first(water_consumption) AS water_consumption, first(water_hot) AS water_hot
FROM r WHERE water_consumption IS NOT NULL AND water_hot IS NOT NULL
GROUP BY meter_id, run HAVING count(*) >= 24
"""

TABLE_COLUMN_LIST = """
SELECT table_name, string_agg(column_name, ', ' ORDER BY ordinal_position) AS columns,
       CAST(count(*) AS INTEGER) AS n_columns
FROM information_schema.columns
WHERE table_name IN ('water_readings', 'consumption_forecast', 'house_registry', 'house_status',
                     'registry_raw', 'status_commands', 'retrain_log')
GROUP BY table_name
"""

METER_REPORTING_DELAY = """
SELECT meter_id, CAST(time_5min AS DATE) AS day, count(*) AS n_rows,
       quantile_cont(date_diff('microsecond', time_5min, received_at) / 60000000.0, 0.5) AS median_delay_min,
       quantile_cont(date_diff('microsecond', time_5min, received_at) / 60000000.0, 0.95) AS p95_delay_min,
       max(date_diff('microsecond', time_5min, received_at) / 60000000.0) AS max_delay_min
FROM water_readings GROUP BY meter_id, CAST(time_5min AS DATE)
"""

LATE_ROW_SHARE = """
SELECT CAST(time_5min AS DATE) AS day, l.h AS limit_hours, count(*) AS n_rows,
       count(*) FILTER (WHERE received_at > time_5min + l.h * INTERVAL 1 HOUR) AS n_late,
       count(*) FILTER (WHERE received_at > time_5min + l.h * INTERVAL 1 HOUR) / count(*) AS share_late
FROM water_readings, (VALUES (1), (2), (6), (24)) l(h)
GROUP BY CAST(time_5min AS DATE), l.h
"""

# Thresholds are compared in whole numbers of 1e-9 m³, so that ties don't depend on rounding.
METER_FAULT_SIGNS = f"""
WITH loaded AS ({READINGS_LOAD}), gaps AS ({READING_GAPS}),
x AS (SELECT *, CAST(round_even(water_consumption * 1e9, 0) AS BIGINT) AS cold FROM loaded),
m AS (SELECT meter_id, cold, median(cold) OVER (PARTITION BY meter_id ORDER BY time_5min
        RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR FOLLOWING) AS usual FROM x),
s AS (SELECT meter_id, count(*) FILTER (cold > 10000000 AND cold > 3 * usual) AS n_surges FROM m GROUP BY meter_id),
d AS (SELECT meter_id, CAST(time_5min AS DATE) AS day, sum(water_consumption) AS cold, sum(water_hot) AS hot
      FROM loaded WHERE water_consumption IS NOT NULL AND water_hot IS NOT NULL GROUP BY ALL
      HAVING round(sum(water_consumption), 9) > 0.05),
p AS (SELECT a.meter_id, median(((b.cold - b.hot) / b.cold - (a.cold - a.hot) / a.cold) / (b.day - a.day)) AS drift
      FROM d a JOIN d b ON a.meter_id = b.meter_id AND a.day < b.day GROUP BY a.meter_id),
n AS (SELECT meter_id, count(*) AS n_days, max(day) - min(day) AS span FROM d GROUP BY meter_id)
SELECT s.meter_id, gaps.id_house, n_surges, coalesce(n_days, 0) AS n_days, CASE WHEN n_days >= 7 THEN drift END AS drift_per_day,
       coalesce(n_days >= 7 AND abs(drift) * span > 0.1, false) AS drifting
FROM s JOIN gaps USING (meter_id) LEFT JOIN n USING (meter_id) LEFT JOIN p USING (meter_id)
"""
