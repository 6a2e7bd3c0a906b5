"""Parse the first worksheet of an XLSX file into rows of strings. Runs on executors, one file at a time."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

import numpy as np

# Exceptions that reading a corrupt or non-XLSX file can raise.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Sheet size limits and built-in date/time format IDs from the Office Open XML standard.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

# All error cells are normalized to this value.
ERROR_TEXT = "#N/A"

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")


class Workbook:
    """Reader for an XLSX file. Any method may raise one of ``READ_ERRORS``."""

    def __init__(self, content: bytes | None):
        self._archive = zipfile.ZipFile(io.BytesIO(content or b""))
        workbook_path = dict(self._links("").values())["officeDocument"]
        workbook = self._parse(workbook_path)
        rels = self._links(workbook_path)
        self._ns = workbook.tag.removesuffix("workbook")
        sheets = workbook.iter(f"{self._ns}sheet")
        sheet_parts = [
            rels[rel_id]
            for sheet in sheets
            for key, rel_id in sheet.items()
            if key.endswith("}id")
        ]
        self._first_tab = [
            path for part_type, path in sheet_parts if part_type == "worksheet"
        ][0]
        self._is_1904 = any(
            node.get("date1904") in ("1", "true")
            for node in workbook.iter(f"{self._ns}workbookPr")
        )
        parts = dict(rels.values())
        self._strings = [
            self._rich_text(item) for item in self._parse(parts.get("sharedStrings"))
        ]
        self._styles = self._parse(parts.get("styles"))
        self._formats = self._styles.findall("{*}cellXfs/{*}xf")
        codes = {
            node.get("numFmtId"): node.get("formatCode", "")
            for node in self._styles.findall("{*}numFmts/*")
        }
        self._date_styles = {
            str(i)
            for i, xf in enumerate(self._formats)
            if _is_date_format(xf.get("numFmtId", "0"), codes)
        }

    def rows(self) -> Iterator[tuple[int, list[str | None], int]]:
        """Yield each stored row's number, cell values from column A (``None`` if empty) and first cell's style ID."""
        row_no, row_tag = 0, f"{self._ns}row"
        for _, row in ElementTree.iterparse(self._archive.open(self._first_tab)):
            if row.tag != row_tag:
                continue
            row_no = int(row.get("r", row_no + 1))
            values, column_no = {}, 0
            for cell in row.iter(f"{self._ns}c"):
                column_no = _column_number(cell.get("r", "")) or column_no + 1
                if text := self._cell_text(cell):
                    values[column_no] = text
            width = max(values, default=0)
            if not 1 <= row_no <= MAX_ROWS or width > MAX_COLUMNS:
                raise ValueError(f"row {row_no} lies outside the sheet")
            yield row_no, [values.get(i) for i in range(1, width + 1)], (
                int(row[0].get("s", 0)) if len(row) else 0
            )
            row.clear()

    def appearance(self, style_id: int) -> tuple[str | None, bool]:
        """Return a style's RGB fill colour and whether its font is bold."""
        fill = self._styles.findall("{*}fills/*")[
            int(self._formats[style_id].get("fillId", 0))
        ]
        font = self._styles.findall("{*}fonts/*")[
            int(self._formats[style_id].get("fontId", 0))
        ]
        colour = fill.find(".//{*}fgColor[@rgb]")
        return None if colour is None else colour.get("rgb")[-6:], font.find(
            "{*}b"
        ) is not None

    def _parse(self, path: str | None) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(path) if path else "<absent/>")

    def _links(self, part_path: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each relationship of ``part_path``, keyed by relationship ID."""
        directory, name = posixpath.split(part_path)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(directory, rel.attrib["Target"])
                ).lstrip("/"),
            )
            for rel in self._parse(posixpath.join(directory, "_rels", f"{name}.rels"))
        }

    def _rich_text(self, item: ElementTree.Element) -> str:
        return _unescape(
            "".join(
                run.findtext(f"{self._ns}t", "")
                for run in [item, *item.findall(f"{self._ns}r")]
            )
        )

    def _cell_text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{self._ns}v")
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell.findall(f"{self._ns}is")))
        if not raw_value:
            return None
        match cell_type:
            case "s":
                return self._strings[int(raw_value)]
            case "str":
                return _unescape(raw_value)
            case "b":
                return "TRUE" if raw_value in ("1", "true") else "FALSE"
            case "e":
                return ERROR_TEXT
            case "d":
                return _format_iso_timestamp(raw_value)
        if cell.get("s", "0") in self._date_styles:
            return _format_serial_timestamp(float(raw_value), self._is_1904)
        return np.format_float_positional(float(raw_value), trim="-")


def _is_date_format(format_id: str, custom_codes: dict[str, str]) -> bool:
    if format_id in custom_codes:
        return bool(
            re.search(
                "[ymdhs]",
                _FORMAT_LITERALS.sub("", custom_codes[format_id]),
                re.IGNORECASE,
            )
        )
    return int(format_id) in _DATE_FORMAT_IDS


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _format_rounded_timestamp(timestamp: datetime) -> str:
    return (timestamp.replace(tzinfo=None) + timedelta(milliseconds=500)).isoformat(
        " ", "seconds"
    )


def _format_iso_timestamp(raw_value: str) -> str:
    try:
        return _format_rounded_timestamp(datetime.fromisoformat(raw_value))
    except (ValueError, OverflowError):
        return raw_value


def _format_serial_timestamp(days: float, is_1904: bool) -> str:
    # Excel's 1900 date system treats 1900 as a leap year: serial day 60 is the nonexistent 29 February.
    epoch = (
        datetime(1904, 1, 1)
        if is_1904
        else datetime(1899, 12, 31 if 0 < days < 60 else 30)
    )
    try:
        return _format_rounded_timestamp(epoch + timedelta(days=days))
    except (ValueError, OverflowError):
        return ERROR_TEXT
