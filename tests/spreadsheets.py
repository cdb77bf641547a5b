"""Build small .xlsx files and parse them with regexes, independently of the library's decoder."""

from __future__ import annotations

import io
import re
import zipfile
from html import escape, unescape
from string import ascii_uppercase

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

COLUMN_LETTERS = [
    *ascii_uppercase,
    *(a + b for a in ascii_uppercase for b in ascii_uppercase),
]


def _build_relationships_xml(targets: list[tuple[str, str]]) -> str:
    relationships = (
        f'<Relationship Id="r{index}" Type="{OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'


def build_workbook_from_xml(
    sheets: dict[str, str], shared_strings_xml: str = ""
) -> bytes:
    """Build a workbook from each sheet's row XML. Worksheet parts are numbered in reverse order."""
    parts = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    sheet_entries = "".join(
        f'<sheet name="{name}" r:id="r{index}"/>' for index, name in enumerate(sheets)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "_rels/.rels",
            _build_relationships_xml([("officeDocument", "xl/workbook.xml")]),
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{OFFICE_RELS_NS}"><sheets>{sheet_entries}</sheets></workbook>',
        )
        relationships = [
            *(("worksheet", part) for part in parts),
            ("sharedStrings", "/xl/texts.xml"),
        ]
        archive.writestr(
            "xl/_rels/workbook.xml.rels", _build_relationships_xml(relationships)
        )
        archive.writestr(
            "xl/texts.xml", f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>'
        )
        for part, rows_xml in zip(parts, sheets.values()):
            sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/{part}", sheet_xml)
    return buffer.getvalue()


def build_workbook(rows: list[list | None]) -> bytes:
    """Build a single-sheet workbook of numbers and text. Use None to skip a row or cell."""

    def build_cell_xml(address: str, value) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'

    def build_row_xml(row_number: int, values: list) -> str:
        cells = (
            build_cell_xml(f"{column}{row_number}", v)
            for column, v in zip(COLUMN_LETTERS, values)
            if v is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    return build_workbook_from_xml(
        {"Data": "".join(build_row_xml(n, r) for n, r in enumerate(rows, 1) if r)}
    )


def scan_cells(content: bytes) -> dict[tuple[int, int], tuple[str, bool]] | None:
    """Map (row, column) to (text, is_numeric) for the first sheet, or return None for non-ZIP content."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return unescape(
            "".join(re.findall(r"<[tv](?: [^>]*)?>(.*?)</[tv]>", xml, re.S))
        )

    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    target = re.search(
        rf'Id="{rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    cell_pattern = r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>'
    return {
        (int(row), COLUMN_LETTERS.index(column) + 1): (
            extract_text(
                shared_strings[int(extract_text(body))] if cell_type == "s" else body
            ),
            cell_type in ("", "n", "b"),
        )
        for column, row, cell_type, body in re.findall(
            cell_pattern, parts[f"xl/{target}"], re.S
        )
        if cell_type != "e"
    }
