"""Default parameters of the monitoring jobs.

Each value is only a default: every operator takes it as an argument.
"""

from __future__ import annotations

import datetime as _dt

# Thresholds of the monitoring rules.
LOW_RATIO = 0.2              # a reading is low under 20 % of the unit's capacity
GAP_HOURS = 3.0              # coverage holes longer than this are gaps
FETCH_CAP_HOURS = 240.0      # one backfill request spans at most ten days
FALLBACK_HOURS = 2.0         # catch-up lookback when an area has no history
SILENCE_TOLERANCE_MINUTES = 2.0  # a unit is fresh when seen this close to the area's newest time
FILL_HOURS = 3               # holes between measured hours this far apart are filled in hourly series
OUTLOOK_HOURS = 24.0         # how far ahead a return to service is estimated
DEFAULT_KIND = "nuclear"     # production type kept by cleaning (substring, any case)
DEFAULT_ZONE = "Europe/Paris"

# Placeholder attributes given to units first seen in provider data.
PLACEHOLDER_LOCATION = "Unknown"
PLACEHOLDER_TYPE = "Unknown"
PLACEHOLDER_DATE = _dt.date(2023, 1, 1)

# Metric label of a consumption channel (compared trimmed, ignoring case).
CONSUMPTION_METRIC = "actual consumption"

# Value texts that mean "no reading" (compared trimmed, ignoring case).
BLANK_TOKENS = ("", "nan", "-nan")

# Export file name suffixes.
RAW_SUFFIX = "_output.csv"
CLEANED_SUFFIX = "_output_filtered.csv"

# Logical run time used when a job is started without one; scheduled runs
# pass their own through ``as_of`` or the ``fleetpulse.as_of`` setting.
DEFAULT_AS_OF = _dt.datetime(2024, 4, 2, 0, 0, tzinfo=_dt.timezone.utc)
