"""Helpers for writing small XLSX workbooks and reading test data workbooks independently of the library."""

import html
import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

MANUAL_HEADERS = ["Fecha", "Nivel (msnm)", "Cota Punto Referencia (msnm)"]
LOGGER_HEADERS = MANUAL_HEADERS[:2]


def to_excel_serial(day: date, day_fraction: float = 0.0) -> float:
    """Convert a date to an Excel serial number, adding an optional fraction of a day."""
    return (day - date(1899, 12, 30)).days + day_fraction


def _build_relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="r{i}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships}</Relationships>'


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence] | str],
    inline: bool = False,
    properties: str = "",
) -> bytes:
    """Build a workbook from rows of strings, numbers and None (blank). A sheet given as a string is raw row XML."""
    shared_strings: dict[str, int] = {}

    def build_cell_xml(address: str, value: object) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value!r}</v></c>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'

    def build_row_xml(row_number: int, values: Sequence) -> str:
        cells = "".join(
            build_cell_xml(f"{chr(ord('A') + col_index)}{row_number}", value)
            for col_index, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>'

    # Number the worksheet parts in reverse so that readers must resolve relationships to get the right order.
    paths = [f"worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    parts = {}
    for path, rows in zip(paths, sheets.values()):
        rows_xml = (
            rows
            if isinstance(rows, str)
            else "".join(
                build_row_xml(i, values) for i, values in enumerate(rows, start=1)
            )
        )
        parts[f"xl/{path}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    contents = f"{properties}<sheets>{sheets_xml}</sheets>"
    parts |= {
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{contents}</workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            [
                *(("worksheet", path) for path in paths),
                ("sharedStrings", "/xl/sharedStrings.xml"),
            ]
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si><t>{escape(s)}</t></si>" for s in shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def build_logger_workbook(*readings: tuple[date, object]) -> bytes:
    """Build a well workbook that contains only a logger sheet."""
    return build_workbook(
        {
            "Nivel Continuo": [
                LOGGER_HEADERS,
                *([to_excel_serial(day), level] for day, level in readings),
            ]
        }
    )


def read_workbook(
    body: bytes | None,
) -> dict[str, dict[tuple[int, int], str | float]] | None:
    """Parse each sheet's cells with regular expressions, keyed by (row, column) number. Return None if unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(body or b"")):
        return None
    archive = zipfile.ZipFile(io.BytesIO(body))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = re.findall(
        r"<t[^>]*>([^<]*)</t>", parts.get("xl/sharedStrings.xml", "")
    )
    targets = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="(?:/xl/)?([^"]+)"',
            parts["xl/_rels/workbook.xml.rels"],
        )
    )
    sheets = {}
    for name, rel_id in re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    ):
        cells = sheets[html.unescape(name)] = {}
        xml = parts[f"xl/{targets[rel_id]}"]
        for col_letter, row, attrs, content in re.findall(
            r'<c r="(\w)(\d+)"([^>]*)>(.*?)</c>', xml, re.DOTALL
        ):
            text = re.sub(r"<[^>]*>", "", content)
            text = shared_strings[int(text)] if 't="s"' in attrs else text
            cells[int(row), ord(col_letter) - ord("A") + 1] = (
                html.unescape(text) if 't="' in attrs else float(text)
            )
    return sheets
