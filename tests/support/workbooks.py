"""Builders for XLSX test files, independent of the library's own writer."""

import io
import zipfile
from string import ascii_uppercase
from xml.sax.saxutils import escape

ORDER_HEADERS = [
    "RequestNo",
    "code",
    "Retailer",
    "status",
    "PGType",
    "amount",
    "AddedDate",
]
PAYMENT_HEADERS = ["Order Id", "Status", "Total Amount", "PGType"]
HIERARCHY_HEADERS = ["code", "head", "asmname", "parentcode"]

BUILT_IN_DATE, CUSTOM_DATE, CURRENCY = 1, 2, 3

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES = (
    r'<numFmts><numFmt numFmtId="164" formatCode="dd\-mm\-yyyy"/>'
    r'<numFmt numFmtId="165" formatCode="&quot;days&quot;\ 0.00;[Red]\-0.00"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def _make_relationships_xml(*relationships) -> str:
    elements = [
        f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(relationships)
    ]
    return f"<Relationships>{''.join(elements)}</Relationships>"


def make_raw_workbook(
    sheet_data: str, shared_strings: str = "", date1904: bool = False
) -> bytes:
    """Build a workbook whose first sheet contains the given XML rows.

    That sheet is stored as ``sheet2.xml``, after a dummy sheet, to catch readers that rely on file order.
    """
    parts = {
        "_rels/.rels": _make_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{int(date1904)}"/>'
            '<sheets><sheet name="Export" r:id="r1"/><sheet name="Notes" r:id="r0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _make_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{make_sheet_xml([[1], [2]])}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{_STYLES}</styleSheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_sheet_xml(rows) -> str:
    """Serialize rows of strings and numbers to worksheet XML, omitting ``None`` cells and empty rows."""

    def render_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value).replace("\r", "_x000D_")}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_no}">{"".join(render_cell(f"{ascii_uppercase[i]}{row_no}", v) for i, v in enumerate(row))}</row>'
        for row_no, row in enumerate(rows, 1)
        if row
    )


def workbook(*rows) -> bytes:
    return make_raw_workbook(make_sheet_xml(rows))


def make_batch_files(
    batch_id, orders=(), payments=(), hierarchy=(), **overrides
) -> list[dict]:
    """Build the three files of a valid batch.

    Set ``<feed>_file`` to bytes to override that feed's file, or to ``False`` to omit it.
    """
    defaults = {
        "hierarchy": workbook(HIERARCHY_HEADERS, *hierarchy),
        "orders": workbook(ORDER_HEADERS, *orders),
        "payments": workbook(PAYMENT_HEADERS, *payments),
    }
    resolved = {
        feed: overrides.get(f"{feed}_file", content)
        for feed, content in defaults.items()
    }
    included = {
        feed: content for feed, content in resolved.items() if content is not False
    }
    return [
        {"batch_id": batch_id, "feed": feed, "file_bytes": content}
        for feed, content in included.items()
    ]
