"""Reporting settings of the district snapshot the jobs run for by default.

All of them can be passed explicitly; nothing reads the wall clock, so reruns
give the same rows.
"""

#: Reporting time of the monitoring job (traffic light, recent events).
REPORT_TIME = "2026-03-20 12:00:00"
#: Look-back of the building incident history text, in hours.
HISTORY_HOURS = 720
#: Forecast comparison period (both ends included).
FORECAST_START = "2026-03-16 00:00:00"
FORECAST_END = "2026-03-23 00:00:00"
#: Start of the next-day forecast listing.
FORECAST_AS_OF = "2026-03-23 00:00:00"
#: Instant at which residual spreads are calibrated.
CALIBRATION_TIME = "2026-03-18 08:15:00"
#: Replay range of the hourly health timeline (both ends included).
TIMELINE_START = "2026-03-02 01:00:00"
TIMELINE_END = "2026-03-23 00:00:00"
#: District whose buildings the registry import keeps.
DISTRICT = "Кленовая Роща"
#: Building and day shown by the five-minute detail chart.
DETAIL_HOUSE = 1500000
DETAIL_DAY = "2026-03-10"
#: Training cutoff and forecast horizon end of the forecast retraining.
RETRAIN_CUTOFF = "2026-03-21 00:00:00"
RETRAIN_HORIZON_END = "2026-03-23 00:00:00"
#: Time a retraining run is logged at.
RETRAIN_NOW = "2026-03-20 12:34:56"
#: Seed of the sampled forecast buildings of the district report.
SAMPLE_SEED = 42
#: First and last day of the incident risk forecast.
RISK_FIRST_DAY, RISK_LAST_DAY = "2026-03-16", "2026-03-22"
#: Cutoffs of the retraining runs whose forecasts are measured on the two days after.
QUALITY_CUTOFFS = ("2026-03-14 00:00:00", "2026-03-21 00:00:00")
#: Days between which period statistics are given.
STATISTICS_FIRST_DAY, STATISTICS_LAST_DAY = "2026-03-02", "2026-03-22"
