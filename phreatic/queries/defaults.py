"""Default settings for the built-in queries."""

from datetime import date

from phreatic.settings import IngestionSettings, PreparationSettings

RUN_DATE = date(2025, 4, 1)

# A station is reported as stale after 15 days, but is only re-ingested after 20.
STALE_AFTER_DAYS = 15
INGESTION = IngestionSettings(RUN_DATE, expiry_days=20)

PREPARATION = PreparationSettings(train_end=date(2024, 12, 31))
