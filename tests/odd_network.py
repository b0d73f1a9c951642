"""A small synthetic monitoring network in which nearly every row covers an edge case."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_tables
from tests.workbooks import (
    LOGGER_HEADERS,
    MANUAL_HEADERS,
    build_logger_workbook,
    to_excel_serial,
    build_workbook,
)

NAN, INFINITY = math.nan, math.inf
MARCH_DATES = [date(2025, 3, day) for day in range(1, 32)]


def _date_range(start_date: str, end_date: str) -> list[date]:
    start = date.fromisoformat(start_date)
    end = date.fromisoformat(end_date)
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def _make_catalog_rows() -> list[tuple]:
    entries = [
        ("wells", "W 1", "u/w1", "Cuenca Orvalia", None, 500_000.0, 7_400_000.0),
        ("wells", "W 1", "u/other", "Vega Ñarupe", "ignored", 510_000.0, 7_400_000.0),
        ("wells", "w 1", "u/w1", "cuenca orvalia", "B", 500_000.0, 7_410_000.0),
        ("wells", "Ñ/2", "u/slow", "Vega Ñarupe", "", 503_000.0, 7_404_000.0),
        ("wells", "007", "u/too-slow", None, None, 100_000.0, 1_000_000.0),
        ("wells", "closed", "u/html", " ", None, 501_000.0, 7_401_000.0),
        ("wells", "stuck", None, "Cuenca Orvalia ", None, 900_000.0, 10_000_000.0),
        ("wells", "sparse", "u/bad-cell", "A", None, 502_000.0, 7_399_000.0),
        ("wells", "swapped", "u/no-header", "A", None, 7_400_000.0, 500_000.0),
        ("wells", "nowhere", "  ", "A", None, NAN, None),
        ("wells", "fresh", "u/w1", "A", None, None, 7_400_000.0),
        ("wells", "undated", "u/undated", "A", None, INFINITY, 7_400_000.0),
        ("wells", "withdrawn", "u/withdrawn", "A", None, 499_000.0, 7_400_500.0),
        ("meteo", "M.1", "u/m1", "A", None, 500_000.0, 7_410_000.0),
        ("meteo", "M.2", "u/m-bad", None, None, 500_000.0, 7_410_000.0),
        ("meteo", "late", "u/w1", "A", None, 504_000.0, 7_401_000.0),
        ("meteo", "old", "u/none", "B", None, 620_000.0, 7_100_000.0),
        ("meteo", "W 1", "u/cut", "B", None, 507_000.0, 7_400_000.0),
        ("tide", "W 1", "u/w1", "B", None, 500_000.0, 7_400_000.0),
    ]
    return [(i, *entry) for i, entry in enumerate(entries)][::-1]


def _make_source_workbook_rows() -> list[tuple]:
    well_workbook = build_workbook(
        {
            "Ficha": [["Campo"], ["not a reading"]],
            "Nivel Manual": [
                ["Nota", *MANUAL_HEADERS],
                ["x", to_excel_serial(MARCH_DATES[0], 0.999), 10.0, "2.300,45"],
                [None, " 2025-03-01 08:30 ", " 12 ", 2300.55],
                [None, "2025-03-04T23:59:59", None, "2300.45"],
                [None, " ", 99.0, None],
                [],
            ],
            "Nivel Continuo": [
                LOGGER_HEADERS,
                [to_excel_serial(MARCH_DATES[0]), "1e1"],
                [to_excel_serial(MARCH_DATES[1]), " "],
                [None, 5.0],
            ],
        }
    )
    weather_workbook = build_workbook(
        {
            "Meteorología - T Prom": [
                ["FECHA", "Valór"],
                [to_excel_serial(MARCH_DATES[0]), 1.0],
                [to_excel_serial(MARCH_DATES[1]), None],
            ],
            "T  Prom": [["Valor", "Fecha"], ["3", "2025-03-01"]],
            "Meteorología - Presión ": [
                ["fecha", "valor"],
                [to_excel_serial(MARCH_DATES[2], 0.5), 800],
            ],
            "Notas": [[" Fecha", "Valor"], ["yesterday", "text"]],
        },
        inline=True,
    )
    # The corrupt response bodies are synthetic.
    responses = [
        ("u/w1", 1.0, build_logger_workbook((MARCH_DATES[20], 1.0))),
        ("u/w1", 15.0, well_workbook),
        (
            "u/slow",
            30.0,
            build_logger_workbook((MARCH_DATES[0], 7.0), (MARCH_DATES[0], 8.0)),
        ),
        ("u/too-slow", 30.5, well_workbook),
        ("u/html", 1.0, well_workbook),
        ("u/html", 20.0, b"<html>gone</html>"),
        (
            "u/bad-cell",
            1.0,
            build_logger_workbook((MARCH_DATES[0], 1.0), (MARCH_DATES[1], "12,5")),
        ),
        (
            "u/no-header",
            1.0,
            build_workbook(
                {
                    "Nivel Manual": [LOGGER_HEADERS],
                    "Nivel Continuo": [LOGGER_HEADERS, [45000, 1]],
                }
            ),
        ),
        (
            "u/undated",
            1.0,
            build_workbook(
                {"Nivel Continuo": [LOGGER_HEADERS, [None, 1.0]], "nivel manual ": []}
            ),
        ),
        ("u/withdrawn", 1.0, well_workbook),
        ("u/withdrawn", 99.0, None),
        ("u/m1", 2.0, weather_workbook),
        (
            "u/m-bad",
            2.0,
            build_workbook(
                {"Prec": [["Fecha", "Valor"], ["01/03/2025", 1.0], [45000, 1.0]]}
            ),
        ),
        ("u/cut", 2.0, weather_workbook[:300]),
        ("u/unlisted", 2.0, b""),
    ]
    return [
        (i, url, datetime(2025, 3, 1), *response)
        for i, (url, *response) in enumerate(responses)
    ]


def _make_staged_file_rows() -> list[tuple]:
    march_1 = to_excel_serial(MARCH_DATES[0])
    march_4 = to_excel_serial(MARCH_DATES[3])
    headers = ["ds", "well_id", "system", "subsystem", "reference_level", "level.m"]
    rows_by_path = {
        "wells/ok.xlsx": [
            headers,
            [march_4, "other", "B", "s", 7.0, " 4 "],
            [march_1 + 0.9, 12345678.0, None, "s", 5.0, 1.0],
            ["2025-03-01", "other", "B", "s", 6.0, 2.0],
            [None, "other", "B", "s", 6.0, "undated text"],
        ],
        "meteo/ok.xlsx": [["prec", "meteo_id", "ds", "never"], [1.5, "M 9", march_1]],
        "meteo/no variables.xlsx": [["ds", "meteo_id"], [march_1, "M 8"]],
        "meteo/wrong id.xlsx": [["ds", "well_id", "prec"], [march_1, "W", 1.0]],
        "wells/blank id.xlsx": [["ds", "well_id"], [march_1, " "], [march_4, "W"]],
        "wells/no ds.xlsx": [["DS", "well_id"], [march_1, "W"]],
        "wells/nothing.xlsx": [],
        "wells/bad date.xlsx": [["ds", "well_id"], ["2025-02-30", "W"]],
        "wells/bad number.xlsx": [["ds", "well_id", "level"], [march_1, "W", "dry"]],
        "wells/empty.xlsx": [["ds", "well_id"], [None, "W"]],
        "wells/shouting.XLSX": [["ds", "well_id"], [march_1, "W"]],
        "other/ok.xlsx": [["ds", "well_id"], [march_1, "W"]],
    }
    files = [
        (path, build_workbook({"Sheet1": rows, "Copy": [["ds"], ["ignored"]]}))
        for path, rows in rows_by_path.items()
    ]
    return [*files, ("wells/cut.xlsx", files[0][1][:200])]


def _make_daily_well_rows(rng: random.Random) -> list[tuple]:
    def generate_series(
        well_id: str, system: str | None, days: list[date], period: float
    ) -> list[tuple]:
        rows = []
        for day in days:
            level = 2300 + round(math.sin(day.toordinal() / period) * 256) / 256
            manual_level = level + 0.25 if rng.random() < 0.1 else None
            rows.append(
                (
                    well_id,
                    day,
                    system,
                    None,
                    manual_level and 2310.0,
                    manual_level,
                    rng.choice([level] * 9 + [NAN]),
                )
            )
        return rows

    def with_gap(days: list[date], start: int, length: int) -> list[date]:
        return days[:start] + days[start + length :]

    recent_days = _date_range("2024-09-01", "2025-03-10")
    return [
        *generate_series(
            "W 1", "A", with_gap(_date_range("2022-12-20", "2025-03-10"), 400, 26), 50
        ),
        *generate_series("w 1", "a", with_gap(recent_days, 30, 23), 9),
        *generate_series("Ñ/2", "Ñ", recent_days[:-5], 10),
        *generate_series("007", None, recent_days, 30),
        *generate_series("unlisted", "A", recent_days, 31),
        *generate_series("closed", "A", _date_range("2019-01-01", "2019-02-01"), 5),
        *[
            ("stuck", day, "A", "", None, None, 5.0)
            for day in with_gap(recent_days, 40, 25)
        ],
        *[
            ("sparse", day, "a", None, 1.0, float(i), None)
            for i, day in enumerate(recent_days[::10])
        ],
        ("ends in outage", recent_days[0], "B", None, None, 1.0, None),
        ("ends in outage", recent_days[26], "B", None, None, None, INFINITY),
        ("never read", recent_days[3], "B", None, NAN, None, None),
        ("undated", None, "B", None, 1.0, 1.0, 1.0),
        ("W 1", None, "Z", None, 1.0, 1.0, 1.0),
        ("w 1", date(2024, 8, 29), None, "", NAN, None, None),
        ("w 1", date(2024, 8, 29), "b", None, 3.0, None, None),
        ("w 1", date(2024, 8, 29), "a", "x", 4.0, -INFINITY, None),
        *[
            ("Ñ/2", recent_days[100], "renamed", None, 2311.0, level, None)
            for level in (2300.0, 2300.0, 2301.5)
        ],
    ]


def _make_daily_weather_rows(rng: random.Random) -> list[tuple]:
    def generate_series(
        station_id: str, days: list[date], coverage_rates: list[float]
    ) -> list[tuple]:
        rows = []
        for day in days:
            temperature = round(8 * math.cos(day.timetuple().tm_yday / 58))
            precipitation = rng.choice([0, 0, 0, 0, 2.5, 0.5, -0.25])
            values = [
                precipitation,
                precipitation / 2,
                temperature,
                5 + temperature / 4,
                rng.randint(1, 6),
                rng.randint(10, 60),
            ]
            masked_values = [
                float(value) if rng.random() < coverage else rng.choice([None, NAN])
                for value, coverage in zip(values, coverage_rates)
            ]
            rows.append((station_id, day, "A", *masked_values))
        return rows

    return [
        *generate_series(
            "M.1",
            _date_range("2022-12-01", "2025-03-10"),
            [0.9, 0.2, 0.95, 0.9, 0.1, 0.9],
        ),
        *generate_series(
            "M.2",
            _date_range("2023-12-01", "2024-03-01")
            + _date_range("2024-12-20", "2025-01-20"),
            [1, 1, 1, 1, 0, 0.5],
        ),
        *generate_series("M.2", _date_range("2024-01-01", "2024-01-05"), [1] * 6),
        *generate_series("late", _date_range("2025-03-08", "2025-03-12"), [1] * 6),
        *generate_series(
            "old", _date_range("2019-01-10", "2019-03-01"), [1, 0, 0.5, 1, 1, 0]
        ),
        *generate_series("one day", _date_range("2024-12-31", "2025-01-03"), [1] * 6),
        *generate_series(
            "shut", _date_range("2024-06-01", "2024-06-10"), [1, 0, 0.7, 1, 1, 1]
        ),
        ("silent", date(2021, 1, 1), None, 1.0, None, 1.0),
        ("silent", date(2025, 3, 5), "B", INFINITY, None, 2.0),
        ("undated", None, "B", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]


def _make_reading_tables() -> dict[str, list[tuple]]:
    noon_ts = datetime(2025, 1, 10, 12)
    early_ts = datetime(2025, 1, 25, 23, 59)
    late_ts = datetime(2025, 3, 17)
    # The malformed readings are synthetic.
    raw_levels = [
        "1.5",
        "1.5",
        " 2 ",
        "+3.",
        "-.5",
        "1E+2",
        "1e999",
        "12,5",
        "1.5d",
        "0x1p3",
        "\t1",
        "NaN",
        "",
        " ",
        None,
    ]
    raw_timestamps = [
        " 2025-01-10 ",
        "2025-01-12T08:00",
        "2025-01-12 08:00:59",
        "2025-02-30",
        "2025-01-10 24:00",
        "10/01/2025",
        "",
        None,
    ]
    elevations = [
        ("2.300,45", None),
        ("2300.45", NAN),
        ("1,2,3", None),
        ("1,2,3", 7.0),
        (" ", INFINITY),
        ("1e3", None),
    ]
    header_variants = [
        ("Meteorología - T Prom", "Fecha", "Valor"),
        ("METEOROLOGÍA - T PROM", "FECHA", "Valór"),
        ("Evap ", "fe-cha", "valor"),
        ("Presión", "Fecha", "Valor"),
        ("Prec", " Fecha", "Valor"),
        ("Prec", None, None),
    ]
    observations = [
        (noon_ts, 1.0, early_ts),
        (noon_ts, 1.0, early_ts),
        (noon_ts, 4.0, late_ts),
        (noon_ts, 2.0, late_ts),
        (early_ts, NAN, late_ts),
        (None, 9.0, late_ts),
    ]
    manual_cases = [
        (raw_timestamp, *elevation)
        for raw_timestamp in raw_timestamps
        for elevation in elevations
    ]
    return {
        "logger_readings": [
            *[("W 1", noon_ts, level, early_ts) for level in raw_levels],
            ("W 1", None, "7", early_ts),
            ("W 1", datetime(2025, 2, 5, 23, 59, 59), "8", late_ts),
            ("W 1", datetime(2025, 3, 4), "9", late_ts),
            ("W 1 ", datetime(2025, 4, 2), "9", early_ts),
            ("nowhere", noon_ts, "ERR " + "0F" * 5000, datetime(2025, 3, 16, 23, 59)),
        ],
        "manual_readings": [
            (
                i,
                ["W 1", "fresh", "w 1 "][i % 3],
                raw_timestamp,
                [i, NAN][i % 7 == 3],
                elevation_text,
                elevation,
                "",
                early_ts,
            )
            for i, (raw_timestamp, elevation_text, elevation) in enumerate(manual_cases)
        ],
        "meteo_readings": [
            (station_id, *headers, *observation)
            for station_id in ("M.1", "m.1")
            for headers in header_variants
            for observation in observations
        ],
    }


def write_edge_case_network(data_dir: Path) -> str:
    """Write the network's input tables to ``data_dir`` and return its path."""
    rng = random.Random(7)
    manifest = [
        ("wells/fresh.xlsx", datetime(2025, 3, 12), 1),
        ("wells/W 1.xlsx", datetime(2025, 3, 11, 23, 59, 59), 1),
        ("wells/w 1.XLSX", datetime(2025, 3, 31), 1),
        ("wells/Ñ/2.xlsx", None, 1),
        ("meteo/old.xlsx", datetime(2025, 3, 17), 1),
        ("meteo/stray (1).xlsx", datetime(2025, 3, 16), 0),
    ]
    return write_tables(
        data_dir,
        station_catalog=_make_catalog_rows(),
        landing_manifest=manifest,
        source_workbooks=_make_source_workbook_rows(),
        staged_workbooks=_make_staged_file_rows(),
        well_days=_make_daily_well_rows(rng),
        meteo_days=_make_daily_weather_rows(rng),
        **_make_reading_tables(),
    )
