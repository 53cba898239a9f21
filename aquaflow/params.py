"""Thresholds, frame sizes and fixed texts of the monitoring rules.

Every rule that decides a flag, a colour or a verdict reads its numbers from
here, so a deployment can tune them in one place.
"""

# Readings are taken every five minutes: 12 rows make an hour, 288 a day.
ROWS_PER_HOUR = 12
ROWS_PER_DAY = 288

# Cold/hot deviation rules.  A ratio is only computed when cold water exceeds
# the minimum volume; a deviation counts when the ratio is above the limit.
MIN_COLD_5MIN = 0.01
MIN_COLD_1H = 0.05
DEVIATION_LIMIT = 0.1
# Ratio assigned to a five-minute interval whose cold reading is missing.
MISSING_COLD_RATIO = 0.1

# Traffic light: look-back windows in hours and the Yellow thresholds.
SHORT_WINDOW_HOURS = 24
LONG_WINDOW_HOURS = 120
YELLOW_MIN_INCIDENTS = 3
YELLOW_MIN_WARNINGS = 29

# Forecast verdicts: absolute deviation (m3 per day) still counted as norm,
# and the relative deviation from which a day counts as an incident.
NORM_BAND = 1.54
INCIDENT_SHARE = 0.1
MIN_FORECAST = 0.01

# Event type codes: 1 incident start, 2 incident end, 3 warning.
EVENT_INCIDENT = 1
EVENT_RESOLVED = 2
EVENT_WARNING = 3

# Comment texts of the three event types; the incident text is followed by
# the hourly deviation in percent, right-aligned in four characters.
COMMENT_INCIDENT_PREFIX = "Инцидент: отклонение ХВС-ГВС за 1 час на"
COMMENT_RESOLVED = "Отклонения за 1 час нет"
COMMENT_WARNING = "Предупреждение: отклонение ХВС-ГВС за 5 мин"

# Display names of event types 1 and 3.
EVENT_LABEL_INCIDENT = "Инцидент"
EVENT_LABEL_WARNING = "Предупреждение"

# Health colours as stored, and operator incident statuses as stored.
HEALTH_RED = "Red"
HEALTH_YELLOW = "Yellow"
HEALTH_GREEN = "Green"
OPEN_STATUSES = ("New", "Work", "Repair")
WORKED_STATUSES = ("Work", "Repair")

# Russian labels of the stored incident statuses, in the order New, Work,
# Repair, Resolved, and the label of a missing status.
STATUS_LABELS = {
    "New": "Новый",
    "Work": "В работе",
    "Repair": "В ремонте",
    "Resolved": "Решен",
}
NO_STATUS_LABEL = "Статус не задан"

# Fallback texts of report lines.
NO_ADDRESS = "Адрес не указан"
UNKNOWN_ADDRESS = "Адрес неизвестен"
NO_COMMENT = "Комментарий отсутствует"
NO_DATA = "Нет данных"

# Verdict texts for the past day, the next 24 hours and the next 48 hours,
# each as (norm, incident, warning).
VERDICT_PREV = ("Норма за прошлые сутки", "Инцидент за прошлые сутки",
                "Предупреждение за прошлые сутки")
VERDICT_NEXT = ("Прогноз на 24ч - норма", "Прогноз на 24ч - инцидент",
                "Прогноз на 24ч - предупреждение")
VERDICT_NEXT2 = ("Прогноз на 48ч - норма", "Прогноз на 48ч - инцидент",
                 "Прогноз на 48ч - предупреждение")

# Alert feed texts.
ALERT_SUBJECT_PREFIX = "🚨 Новый инцидент в доме - "
ALERT_HEALTH_TEXT = {"red": "Критический", "yellow": "Проблемный"}

# Prefix of the short address of test stands cloned from a donor building.
TEST_STAND_PREFIX = "Проверочная линия"
