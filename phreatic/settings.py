"""Settings for the ingestion and preparation jobs."""

from dataclasses import dataclass
from datetime import date, timedelta

from phreatic.stations import WEATHER, WEATHER_VARIABLES, WELLS, StationKind


@dataclass(frozen=True)
class UtmZone:
    """The UTM zone of a catalog's coordinates."""

    number: int = 19
    south: bool = True

    def __post_init__(self) -> None:
        if not 1 <= self.number <= 60:
            raise ValueError(f"UTM zones run from 1 to 60, got {self.number}")

    def __str__(self) -> str:
        return f"{self.number}{'S' if self.south else 'N'}"

    @classmethod
    def parse(cls, text: str) -> "UtmZone":
        """Parse a zone from its number and hemisphere, such as ``19S``."""
        if not text.endswith(("N", "S")):
            raise ValueError(f"a UTM zone ends in N or S, got {text}")
        return cls(int(text[:-1]), south=text.endswith("S"))


@dataclass(frozen=True)
class IngestionSettings:
    """Staleness, timeout and retry settings for ingestion.

    A station is fetched when its data was ingested more than ``expiry_days`` before ``run_date``. Stations
    that fail with a ``timeout``-second limit get a second pass with ``retry_timeout``; in both passes a
    failed download is retried up to ``retries`` times. The first pass ingests its stations in ``waves``
    sequential batches, so an interruption loses at most one batch of work.
    """

    run_date: date
    expiry_days: int = 15
    timeout: float = 15
    retry_timeout: float = 30
    retries: int = 4
    waves: int = 1

    def __post_init__(self) -> None:
        if self.retries < 0 or self.waves < 1:
            raise ValueError(
                "retries must not be negative, and there must be at least one wave"
            )


@dataclass(frozen=True)
class PreparationSettings:
    """Date windows and thresholds for feature preparation. All lengths are in days.

    Window bounds are inclusive, so the training window covers ``train_length + 1`` days ending on ``train_end``
    and the test window covers the next ``horizon + 1`` days. Clustering time is quadratic in the number of
    dates common to all wells; if these span years, downsample first by averaging over ``segment_days``.

    Every station gets a series for each of ``variables``, and for any extra variable only if it reports it. In the
    feature tables, the ``extra_columns`` most widely reported extras get their own columns and the rest go in a map.
    """

    train_end: date
    horizon: int = 60
    train_length: int = 730
    max_gap: int = 25
    history_length: int = 1826
    sparse_share: float = 0.7
    smoothing_window: int = 15
    min_clusters: int = 5
    max_clusters: int = 14
    segment_days: int = 1
    seed: int = 42
    zone: UtmZone = UtmZone()
    variables: tuple[str, ...] = WEATHER_VARIABLES
    extra_columns: int = 64

    def __post_init__(self) -> None:
        for name in (
            "horizon",
            "train_length",
            "max_gap",
            "history_length",
            "extra_columns",
        ):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        if min(self.smoothing_window, self.segment_days) < 1:
            raise ValueError("smoothing_window and segment_days must be at least 1")
        if not {"prec", "t_prom", "evap"} <= set(self.variables) or not all(
            map(str.isidentifier, self.variables)
        ):
            raise ValueError(
                "variables must be plain names and include prec, t_prom and evap"
            )
        if not 2 <= self.min_clusters <= self.max_clusters:
            raise ValueError(
                "cluster counts must satisfy 2 <= min_clusters <= max_clusters"
            )

    @property
    def kinds(self) -> tuple[StationKind, StationKind]:
        """The well and weather station kinds, with weather configured for ``variables`` plus any extras."""
        return WELLS, WEATHER.measuring(self.variables).opened()

    @property
    def train_start(self) -> date:
        return self.train_end - timedelta(days=self.train_length)

    @property
    def test_start(self) -> date:
        return self.train_end + timedelta(days=1)

    @property
    def test_end(self) -> date:
        return self.test_start + timedelta(days=self.horizon)
