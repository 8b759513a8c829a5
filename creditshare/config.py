"""Defaults of the cost model.  Every job takes these as parameters."""

from __future__ import annotations

import datetime as dt

# Load day used when a job is run without one: queries that ended before
# midnight (UTC) at the start of this day are priced.
DEFAULT_AS_OF = dt.date(2026, 12, 31)

# Watermark of an account that has never been loaded.
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Share of a day's compute credits within which cloud-services credits are free.
CLOUD_SERVICES_ALLOWANCE = 0.1

# How far back (in days before the day after as_of) queries are cut into hours.
HOUR_LOOKBACK_DAYS = 730

# Usage types whose name starts with this text are the overage variants.
OVERAGE_PREFIX = "overage-"

# Rate-sheet labels of warehouse compute and of cloud services.
COMPUTE_SERVICE_TYPE = "WAREHOUSE_METERING"
COMPUTE_USAGE_TYPE = "compute"
CLOUD_SERVICE_TYPE = "CLOUD_SERVICES"
CLOUD_USAGE_TYPE = "cloud services"

# Databases holding an account's query history are named <ACCOUNT><suffix>.
HISTORY_DATABASE_SUFFIX = "_QHIST"

# Accounts argument of a load request that selects every account.
ALL_ACCOUNTS = "ALL"

# Optional date column (such as a folder partition) of the query history that
# holds each statement's end date; load windows then also prune on it.
HISTORY_END_DATE_COLUMN = "end_date"

# Days of margin around the load window when pruning on that date, so that a
# date taken in any time zone still keeps every row of the window.
END_DATE_MARGIN_DAYS = 1
