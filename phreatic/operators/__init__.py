"""DataFrame transformations.

Two layouts are used throughout. A *panel* has one row per station and day (``ds``), with no gaps between
a station's first and last day. A *series table* has one row per station and variable, storing the same
days as an array. Raw rows are always aggregated to daily grain first, with map-side aggregation, so the
size of any later per-station group is bounded by the number of days rather than the number of readings.
"""
