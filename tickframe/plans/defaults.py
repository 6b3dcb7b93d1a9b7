"""Fixed timestamps, periods and symbols that make the built-in queries reproducible."""

from datetime import date

from tickframe.operators.selection import Period

NOW = "2026-01-04 00:00:00"
STORE_RETENTION_NOW = "2026-01-04 12:00:00"
LAST_PROCESSED = "2026-01-01 00:00:00"
CONSOLE_NOW = "2026-01-03 23:59:59"
OUTAGE_START = "2026-01-03 23:59:30"
PANEL_PERIOD = Period.between("2026-01-01 00:02:00", "2026-01-03 23:55:00")
HOLDOUT_PERIOD = Period.since("2026-01-03 00:00:00")
REPORT_DAY = date(2026, 1, 1)
MAIN_SYMBOL = "KORVAQSD"
SECOND_SYMBOL = "ELMIXQSD"
