"""Column and schema definitions for the two station kinds: wells and weather stations."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

# Rain at two gauges, mean temperature, evaporation, wind speed and relative humidity.
WEATHER_VARIABLES = ("prec", "prec_1", "t_prom", "evap", "velvto", "hum_rel")
# Rain is never smoothed and never forecast below zero.
RAIN_VARIABLES = ("prec", "prec_1")
# Variables required by the models; they are kept regardless of sparsity.
PROTECTED_VARIABLES = ("prec", "t_prom", "evap", "velvto")
SMOOTHED_VARIABLES = tuple(
    name for name in WEATHER_VARIABLES if name not in RAIN_VARIABLES
)
OPTIONAL_VARIABLES = tuple(
    name for name in WEATHER_VARIABLES if name not in PROTECTED_VARIABLES
)
# Map column for variables that have no dedicated column.
OTHER_VARIABLES = "other_variables"

# The two column headers of a weather sheet, after normalization.
WEATHER_DATE_HEADER = "fecha"
WEATHER_VALUE_HEADER = "valor"

# A well's reference point elevation, manually measured water level and logger water level.
WELL_LEVELS = ("reference_level", "manual_level", "continue_level")


@dataclass(frozen=True)
class StationKind:
    """Column roles and table names for one station kind.

    ``attributes`` are constant per station after consolidation; ``measures`` vary by day. If ``is_open`` is set,
    the schema ends with a map column that holds all other variables.
    """

    name: str
    key: str
    attributes: tuple[str, ...]
    measures: tuple[str, ...]
    landed_table: str
    consolidated_table: str
    is_open: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        """Ordered column names of the landed and consolidated tables."""
        return (
            self.key,
            "ds",
            *self.attributes,
            *self.measures,
            *([OTHER_VARIABLES] if self.is_open else []),
        )

    @property
    def schema(self) -> str:
        """DDL schema string for ``columns``."""
        types = {
            self.key: "string",
            "ds": "date",
            "system": "string",
            "subsystem": "string",
        }
        types[OTHER_VARIABLES] = "map<string, double>"
        return ", ".join(f"{name} {types.get(name, 'double')}" for name in self.columns)

    def measuring(self, measures: Sequence[str]) -> "StationKind":
        """Return a copy with the given measures, such as weather variables beyond the default six."""
        return replace(self, measures=tuple(measures))

    def opened(self) -> "StationKind":
        """Return a copy whose schema includes the map column for variables not in ``measures``."""
        return replace(self, is_open=True)


WELLS = StationKind(
    name="wells",
    key="well_id",
    attributes=("system", "subsystem", "reference_level"),
    measures=("manual_level", "continue_level"),
    landed_table="well_days",
    consolidated_table="wells_data",
)
WEATHER = StationKind(
    name="meteo",
    key="meteo_id",
    attributes=("system",),
    measures=WEATHER_VARIABLES,
    landed_table="meteo_days",
    consolidated_table="meteo_data",
)
STATION_KINDS = (WELLS, WEATHER)
