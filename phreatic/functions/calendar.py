"""Date-derived columns: season flags and the train/test split label."""

from pyspark.sql import Column
from pyspark.sql.functions import month, when

from phreatic.settings import PreparationSettings

# Months of the Southern Hemisphere seasons and of the high plateau's rainy season.
SEASON_MONTHS = {
    "summer": (12, 1, 2),
    "fall": (3, 4, 5),
    "winter": (6, 7, 8),
    "spring": (9, 10, 11),
    "high_plateau": (12, 1, 2, 3),
}


def season_flags(day: Column) -> dict[str, Column]:
    """Return one 0/1 indicator column per season."""
    return {
        name: month(day).isin(*months).cast("bigint")
        for name, months in SEASON_MONTHS.items()
    }


def split_label(day: Column, settings: PreparationSettings) -> Column:
    """Return ``train`` or ``test`` depending on which date range contains ``day``, or null if neither does."""
    in_training = day.between(settings.train_start, settings.train_end)
    in_test = day.between(settings.test_start, settings.test_end)
    return when(in_training, "train").when(in_test, "test")
