"""Pack the lines of one report into an XLSX file. Runs inside tasks, one report at a time."""

import io
import re
import zipfile
from collections.abc import Sequence
from string import ascii_uppercase
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr

from gatetally.sources.xlsx import MAX_ROWS


class CellStyle(NamedTuple):
    fill: str
    ink: str = "000000"
    bold: bool = True
    size: int = 11
    centred: bool = False


# The colours and fonts of the report's lines, from top to bottom, and the widest that a column may get.
CELL_STYLES = {
    "title": CellStyle("4472C4", ink="FFFFFF", size=12, centred=True),
    "header": CellStyle("FFFF00", centred=True),
    "detail": CellStyle("FFFFFF", bold=False),
    "subtotal": CellStyle("DDEBF7"),
    "grand_total": CellStyle("4472C4", ink="FFFFFF"),
}
MAX_COLUMN_WIDTH = 50

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-"
_NEEDS_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9a-fA-F]{4}_)")


class SheetRow(NamedTuple):
    """A sheet row: one of ``LOOKS``, its text cells, and then its number cells in decimal notation."""

    look: str
    texts: Sequence[str]
    numbers: Sequence[str]


def build_workbook(tab_name: str, lines: Sequence[SheetRow]) -> bytes:
    """A workbook of one tab. The first line is a title, merged across the columns of the others."""
    if len(lines) > MAX_ROWS:
        raise ValueError(f"{len(lines)} lines do not fit on one sheet")
    parts = {
        "[Content_Types].xml": _render_content_types(),
        "_rels/.rels": _links(officeDocument="xl/workbook.xml"),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            f'<sheets><sheet name={quoteattr(tab_name)} sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _links(
            worksheet="worksheets/sheet1.xml", styles="styles.xml"
        ),
        "xl/styles.xml": _styles(),
        "xl/worksheets/sheet1.xml": _render_sheet(lines),
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, xml in parts.items():
            declared = f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n{xml}'
            archive.writestr(zipfile.ZipInfo(name), declared, zipfile.ZIP_DEFLATED)
    return content.getvalue()


def _render_sheet(lines: Sequence[SheetRow]) -> str:
    count = max(len(line.texts) + len(line.numbers) for line in lines)
    widths, rows = [0] * count, []
    for row_no, line in enumerate(lines, 1):
        values = [*line.texts, *line.numbers, *[""] * count][:count]
        widths = [max(width, len(value)) for width, value in zip(widths, values)]
        style = list(CELL_STYLES).index(line.look) + 1
        cells = (
            _render_cell(f"{ascii_uppercase[i]}{row_no}", style, v, i < len(line.texts))
            for i, v in enumerate(values)
        )
        rows.append(f'<row r="{row_no}">{"".join(cells)}</row>')
    columns = "".join(
        f'<col min="{i}" max="{i}" width="{min(width + 2, MAX_COLUMN_WIDTH)}" customWidth="1"/>'
        for i, width in enumerate(widths, 1)
    )
    return (
        f'<worksheet xmlns="{_SPREADSHEET_NS}"><cols>{columns}</cols><sheetData>{"".join(rows)}</sheetData>'
        f'<mergeCells count="1"><mergeCell ref="A1:{ascii_uppercase[count - 1]}1"/></mergeCells></worksheet>'
    )


def _render_cell(address: str, style: int, value: str, is_text: bool) -> str:
    if not value:
        return f'<c r="{address}" s="{style}"/>'
    if not is_text:
        return f'<c r="{address}" s="{style}"><v>{value}</v></c>'
    text = escape(_NEEDS_ESCAPE.sub(lambda found: f"_x{ord(found[0]):04X}_", value))
    return f'<c r="{address}" s="{style}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _styles() -> str:
    """One style per look. The standard reserves the first font, border and style, and the first two fills."""
    fonts = ['<font><sz val="11"/><name val="Calibri"/></font>']
    fills = [
        f'<fill><patternFill patternType="{pattern}"/></fill>'
        for pattern in ("none", "gray125")
    ]
    edges = "".join(
        f'<{edge} style="thin"/>' for edge in ("left", "right", "top", "bottom")
    )
    styles = ['<xf numFmtId="0" fontId="0" fillId="0" borderId="0"/>']
    for look in CELL_STYLES.values():
        alignment = (
            '<alignment horizontal="center" vertical="center"/>' if look.centred else ""
        )
        styles.append(
            f'<xf numFmtId="0" fontId="{len(fonts)}" fillId="{len(fills)}" borderId="1" xfId="0" '
            f'applyFont="1" applyFill="1" applyBorder="1" applyAlignment="1">{alignment}</xf>'
        )
        weight = "<b/>" if look.bold else ""
        fonts.append(
            f'<font>{weight}<sz val="{look.size}"/><color rgb="FF{look.ink}"/><name val="Calibri"/></font>'
        )
        fills.append(
            f'<fill><patternFill patternType="solid"><fgColor rgb="FF{look.fill}"/></patternFill></fill>'
        )
    borders = ["<border/>", f"<border>{edges}</border>"]
    lists = {
        "fonts": fonts,
        "fills": fills,
        "borders": borders,
        "cellStyleXfs": styles[:1],
        "cellXfs": styles,
    }
    body = "".join(
        f'<{tag} count="{len(items)}">{"".join(items)}</{tag}>'
        for tag, items in lists.items()
    )
    return f'<styleSheet xmlns="{_SPREADSHEET_NS}">{body}</styleSheet>'


def _links(**targets: str) -> str:
    links = "".join(
        f'<Relationship Id="rId{i}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
        for i, (kind, target) in enumerate(targets.items(), 1)
    )
    return f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">{links}</Relationships>'


def _render_content_types() -> str:
    kinds = {
        "workbook": "sheet.main",
        "worksheets/sheet1": "worksheet",
        "styles": "styles",
    }
    overrides = "".join(
        f'<Override PartName="/xl/{part}.xml" ContentType="{_CONTENT_TYPE_PREFIX}officedocument.spreadsheetml.{kind}+xml"/>'
        for part, kind in kinds.items()
    )
    return (
        f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}package.relationships+xml"/>'
        f'<Default Extension="xml" ContentType="application/xml"/>{overrides}</Types>'
    )
