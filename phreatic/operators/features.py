"""Model features derived from a weather panel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, try_divide, when

from phreatic.functions.calendar import SEASON_MONTHS, season_flags
from phreatic.operators.panel import cumulative_window

DERIVED_FEATURES = (
    "prec_acum",
    "evap_acum",
    "rel_prec_evap",
    "rel_t_evap",
    *SEASON_MONTHS,
)

# Avoids division by zero in the rain ratio before a station's first wet day.
_EVAPORATION_FLOOR = 1e-6


def add_rain_state(
    panel: DataFrame,
    key: str,
    initial_rain: Column | None = None,
    initial_evap: Column | None = None,
) -> DataFrame:
    """Add ``prec_acum``, the latest non-zero rainfall, and ``evap_acum``, the cumulative evaporation on wet days.

    Null rainfall gives a null ``prec_acum`` and resets it to 0 for the following dry days. Null evaporation
    on a wet day gives a null ``evap_acum``, but the running sum continues afterwards. To resume from saved
    state, pass ``initial_rain`` and ``initial_evap`` as columns that are non-null only on the first day.
    """
    rain, evaporation = col("prec"), col("evap")
    rain_update = coalesce(
        lit(initial_rain), when(rain.isNull(), 0.0).when(rain != 0, rain)
    )
    last_rain = coalesce(
        last(rain_update, ignorenulls=True).over(cumulative_window(key)), lit(0.0)
    )
    wet_day_evap = coalesce(
        lit(initial_evap), when(rain > 0, evaporation).otherwise(0.0)
    )
    return panel.withColumns(
        {
            "prec_acum": when(rain.isNotNull(), last_rain),
            "evap_acum": when(
                wet_day_evap.isNotNull(),
                F.sum(wet_day_evap).over(cumulative_window(key)),
            ),
        }
    )


def add_weather_features(panel: DataFrame, key: str) -> DataFrame:
    """Add all ``DERIVED_FEATURES``: the rain state, two ratios (null on division by zero) and season flags."""
    return add_rain_state(panel, key).withColumns(
        {
            "rel_prec_evap": try_divide(
                "prec_acum", col("evap_acum") + _EVAPORATION_FLOOR
            ),
            "rel_t_evap": try_divide("evap", "t_prom"),
            **season_flags(col("ds")),
        }
    )
