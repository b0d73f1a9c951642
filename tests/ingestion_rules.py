"""Reference implementation of the ingestion rules, applied per station without Spark or the library."""

import unicodedata
from datetime import date, datetime, timedelta
from statistics import fmean

from tests.support import read_rows
from tests.workbooks import LOGGER_HEADERS, MANUAL_HEADERS, read_workbook


def clean(text: str) -> str:
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", text)
        if not unicodedata.combining(char)
    )
    return unaccented.lower().replace("-", "").replace("  ", "_").replace(" ", "_")


def get_headers(cells: dict) -> dict[int, str]:
    return {column: value for (row, column), value in sorted(cells.items()) if row == 1}


def parse_records(cells: dict, normalize_header=str) -> list[dict]:
    """Parse the rows below the header into records, trimming strings and skipping blank cells."""
    headers, rows = get_headers(cells), {}
    for (row, column), value in sorted(cells.items()):
        if row > 1 and str(value).strip():
            header = normalize_header(headers.get(column, ""))
            rows.setdefault(row, {})[header] = (
                value.strip() if isinstance(value, str) else value
            )
    return list(rows.values())


def serial_to_date(value: str | float | None) -> date | None:
    if isinstance(value, str):
        return datetime.fromisoformat(value).date()
    return value and date(1899, 12, 30) + timedelta(days=int(value))


def to_number(value: str | float | None, locale: bool = False) -> float | None:
    if isinstance(value, str):
        return float(value.replace(".", "").replace(",", ".") if locale else value)
    return value


def compute_daily_means(
    station_type: str, sheets: dict
) -> dict[tuple[date, str], float | None]:
    """Return the mean per day and measure. Raise ValueError if the workbook fails validation."""
    readings = []
    for sheet_name, cells in sheets.items():
        headers = set(get_headers(cells).values())
        if station_type == "meteo" and {"fecha", "valor"} <= set(map(clean, headers)):
            variable = clean(sheet_name).replace("meteorologia_", "")
            readings += [
                (
                    serial_to_date(row.get("fecha")),
                    variable,
                    to_number(row.get("valor")),
                )
                for row in parse_records(cells, clean)
            ]
        elif station_type == "wells" and sheet_name in (
            "Nivel Manual",
            "Nivel Continuo",
        ):
            is_manual = sheet_name == "Nivel Manual"
            if not headers >= set(MANUAL_HEADERS if is_manual else LOGGER_HEADERS):
                raise ValueError("missing header")
            for row in parse_records(cells):
                timestamp, level, reference_level = map(row.get, MANUAL_HEADERS)
                readings.append(
                    (
                        serial_to_date(timestamp),
                        "manual_level" if is_manual else "continue_level",
                        to_number(level),
                    )
                )
                readings.append(
                    (
                        serial_to_date(timestamp),
                        "reference_level",
                        to_number(reference_level, locale=True) if is_manual else None,
                    )
                )
    groups = {}
    for ds, measure, value in readings:
        groups.setdefault((ds, measure), []).extend([] if value is None else [value])
    return {
        key: fmean(values) if values else None
        for key, values in groups.items()
        if key[0]
    }


def get_station_responses(folder: str) -> list[tuple[dict, dict]]:
    """Pair each station's first catalog entry with the response for its URL."""
    responses_by_url = {
        file["url"]: file
        for file in sorted(
            read_rows(folder, "source_workbooks"), key=lambda file: file["file_id"]
        )
    }
    entries = sorted(
        read_rows(folder, "station_catalog"), key=lambda entry: -entry["entry_no"]
    )
    first_entries = {
        (entry["station_type"], entry["station_id"]): entry for entry in entries
    }
    return [
        (entry, responses_by_url.get(entry["url"], {"body": None}))
        for entry in first_entries.values()
    ]


def expected_download_error(response: dict, timeout: float) -> str | None:
    if response["body"] is None:
        return "unreachable"
    if response["response_seconds"] > timeout:
        return "timeout"
    return "unreadable" if read_workbook(response["body"]) is None else None


def expected_ingestion_results(folder: str) -> list[tuple[dict, str, int, dict]]:
    """Return the catalog entry, status, attempt count and landed values for each well and weather station."""
    created_at_by_path = {
        file["file_path"]: file["created_at"]
        for file in read_rows(folder, "landing_manifest")
    }

    def get_station_result(entry: dict, response: dict) -> tuple[str, int, dict]:
        landed_at = created_at_by_path.get(
            f"{entry['station_type']}/{entry['station_id']}.xlsx"
        )
        if landed_at and (date(2025, 4, 1) - landed_at.date()).days <= 20:
            return "fresh", 0, {}
        if error := expected_download_error(response, 30):
            return error, 2, {}
        try:
            values = compute_daily_means(
                entry["station_type"], read_workbook(response["body"])
            )
        except ValueError:
            values = {}
        return (
            ("landed", 1 if response["response_seconds"] <= 15 else 2, values)
            if values
            else ("invalid", 2, {})
        )

    stations = [
        pair
        for pair in get_station_responses(folder)
        if pair[0]["station_type"] in ("wells", "meteo")
    ]
    return [
        (entry, *get_station_result(entry, response)) for entry, response in stations
    ]
