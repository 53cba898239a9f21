"""Plain-SQL statements of the forecast-comparison jobs (DuckDB dialect),
over the raw tables registered as views under their table names."""

from aquaflow.plans.monitoring_sql import HOUSE_SERIES

_PERIOD = "BETWEEN TIMESTAMP '2026-03-16 00:00:00' AND TIMESTAMP '2026-03-23 00:00:00'"

FORECAST_RESIDUAL = f"""
WITH s AS ({HOUSE_SERIES}),
f AS (SELECT DISTINCT id_house, ds, yhat FROM consumption_forecast WHERE ds {_PERIOD})
SELECT f.id_house, f.ds, f.yhat, s.water_consumption,
       s.water_consumption - f.yhat AS diffr_cold_mdl,
       CASE WHEN f.yhat > 0.01 THEN abs(s.water_consumption - f.yhat) / f.yhat ELSE 0.0 END AS diffr_ratio_5min
FROM s JOIN f ON s.id_house = f.id_house AND s.time_5min = f.ds
"""

# Frame sums in exact integers of 1e-9 m3; the verdicts compare those
# integers (the share by cross-multiplication).
_N = "CAST(round_even({x} * 1e9, 0) AS BIGINT)"

ROLLING_RESIDUALS = f"""
WITH r AS ({FORECAST_RESIDUAL}),
q AS (SELECT *, {_N.format(x='yhat')} AS m, {_N.format(x='water_consumption')} AS c,
             CASE WHEN diffr_ratio_5min > 0.1 THEN 1 END AS d10 FROM r)
SELECT id_house, ds, yhat, water_consumption, diffr_cold_mdl, diffr_ratio_5min,
  sum(m) OVER wp / 1e9 AS sum_model_prev_24h, sum(c - m) OVER wp / 1e9 AS sum_diffr_prev_24h,
  sum(abs(c - m)) OVER wp / 1e9 AS sum_abs_diffr_prev_24h, sum(c) OVER wp / 1e9 AS sum_cold_prev_24h,
  sum(m) OVER wn / 1e9 AS sum_model_next_24h, sum(c - m) OVER wn / 1e9 AS sum_diffr_next_24h,
  sum(abs(c - m)) OVER wn / 1e9 AS sum_abs_diffr_next_24h, sum(c) OVER wn / 1e9 AS sum_cold_next_24h,
  sum(m) OVER w2 / 1e9 AS sum_model_next2_24h, sum(c - m) OVER w2 / 1e9 AS sum_diffr_next2_24h,
  sum(abs(c - m)) OVER w2 / 1e9 AS sum_abs_diffr_next2_24h, sum(c) OVER w2 / 1e9 AS sum_cold_next2_24h,
  CAST(sum(d10) OVER wp AS BIGINT) AS cnt_difr10_prev24h,
  CAST(sum(d10) OVER wn AS BIGINT) AS cnt_difr10_next24h,
  CAST(sum(d10) OVER w2 AS BIGINT) AS cnt_difr10_next2_24h
FROM q
WINDOW wp AS (PARTITION BY id_house ORDER BY ds, yhat ROWS BETWEEN 287 PRECEDING AND CURRENT ROW),
       wn AS (PARTITION BY id_house ORDER BY ds, yhat ROWS BETWEEN CURRENT ROW AND 288 FOLLOWING),
       w2 AS (PARTITION BY id_house ORDER BY ds, yhat ROWS BETWEEN 289 FOLLOWING AND 576 FOLLOWING)
"""

FORECAST_VERDICTS = f"""
WITH r AS ({ROLLING_RESIDUALS}),
n AS (
  SELECT id_house, ds, yhat, sum_model_prev_24h, sum_model_next_24h, sum_model_next2_24h,
    {_N.format(x='sum_model_prev_24h')} AS mp, {_N.format(x='sum_cold_prev_24h')} AS cp,
    {_N.format(x='sum_model_next_24h')} AS mn, {_N.format(x='sum_cold_next_24h')} AS cn,
    {_N.format(x='sum_model_next2_24h')} AS m2, {_N.format(x='sum_cold_next2_24h')} AS c2
  FROM r),
d AS (SELECT *, abs(mp - cp) AS dp, abs(mn - cn) AS dn, abs(m2 - c2) AS d2 FROM n)
SELECT id_house, ds, yhat,
  dp / 1e9 AS diffr_prev_24h, CASE WHEN mp <> 0 THEN (dp / 1e9) / sum_model_prev_24h END AS prcnt_diffr_prev_24h,
  dn / 1e9 AS diffr_next_24h, CASE WHEN mn <> 0 THEN (dn / 1e9) / sum_model_next_24h END AS prcnt_diffr_next_24h,
  d2 / 1e9 AS diffr_next2_24h, CASE WHEN m2 <> 0 THEN (d2 / 1e9) / sum_model_next2_24h END AS prcnt_diffr_next2_24h,
  CASE WHEN dp <= 1540000000 THEN 'Норма за прошлые сутки'
       WHEN mp > 0 AND dp * 10 >= mp THEN 'Инцидент за прошлые сутки'
       ELSE 'Предупреждение за прошлые сутки' END AS word_prev_24,
  CASE WHEN dn <= 1540000000 THEN 'Прогноз на 24ч - норма'
       WHEN mn > 0 AND dn * 10 >= mn THEN 'Прогноз на 24ч - инцидент'
       ELSE 'Прогноз на 24ч - предупреждение' END AS word_next_24,
  CASE WHEN d2 <= 1540000000 THEN 'Прогноз на 48ч - норма'
       WHEN mn > 0 AND dn * 10 >= mn THEN 'Прогноз на 48ч - инцидент'
       ELSE 'Прогноз на 48ч - предупреждение' END AS word_next_48
FROM d
"""

RESIDUAL_CALIBRATION = f"""
WITH r AS ({ROLLING_RESIDUALS}),
x AS (SELECT r.* FROM r WHERE r.ds = TIMESTAMP '2026-03-18 08:15:00'
      AND r.id_house NOT IN (SELECT id_house FROM house_registry
                             WHERE simple_address LIKE 'Проверочная линия%'))
SELECT avg(sum_model_prev_24h - sum_cold_prev_24h) AS avg_sum_sum_prev,
       stddev_samp(sum_model_prev_24h - sum_cold_prev_24h) AS std_sum_sum_prev,
       avg(sum_diffr_prev_24h) AS avg_sum_diffr_prev_24h, stddev_samp(sum_diffr_prev_24h) AS std_sum_diffr_prev_24h,
       avg(sum_abs_diffr_prev_24h) AS avg_sum_abs_diffr_prev_24h,
       stddev_samp(sum_abs_diffr_prev_24h) AS std_sum_abs_diffr_prev_24h,
       count(*) AS n_rows
FROM x
"""

FORECAST_INTERVAL_COVERAGE = f"""
WITH s AS ({HOUSE_SERIES}),
f AS (SELECT DISTINCT * FROM consumption_forecast WHERE ds {_PERIOD}),
j AS (SELECT f.*, s.water_consumption AS cold FROM s JOIN f ON s.id_house = f.id_house AND s.time_5min = f.ds),
a AS (
  SELECT id_house, count(cold) AS n_pairs,
    count(*) FILTER (WHERE cold IS NOT NULL AND yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL) AS n_banded,
    count(*) FILTER (WHERE cold IS NOT NULL AND yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL
                     AND yhat_lower <= cold AND cold <= yhat_upper) AS inside,
    avg(abs(cold - yhat)) AS mae
  FROM j GROUP BY id_house)
SELECT id_house, n_pairs, n_banded, CASE WHEN n_banded > 0 THEN inside / n_banded END AS share_inside, mae FROM a
"""

FORECAST_NEXT_DAY = """
WITH f AS (SELECT DISTINCT id_house, ds, yhat FROM consumption_forecast
           WHERE ds >= TIMESTAMP '2026-03-23 00:00:00' AND ds < TIMESTAMP '2026-03-24 00:00:00'
             AND minute(ds) = 0)
SELECT f.id_house, f.ds, f.yhat,
       CASE WHEN r.simple_address IS NULL OR r.simple_address = '' THEN 'Адрес не указан' ELSE r.simple_address END AS address,
       strftime(f.ds, '%d/%m %H:%M') AS time_str
FROM f JOIN house_registry r ON r.id_house = f.id_house
"""

FORECAST_SUMMARY = f"""
SELECT count(*) AS total_forecasts, count(DISTINCT id_house) AS n_houses,
       min(ds) AS min_forecast_time, max(ds) AS max_forecast_time
FROM ({FORECAST_NEXT_DAY}) n
"""

FORECAST_BATCH_RUN = FORECAST_VERDICTS
