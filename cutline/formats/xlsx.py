"""Read and write a single ``.xlsx`` workbook (ECMA-376 SpreadsheetML), values only."""

import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple
from urllib.parse import urljoin
from xml.etree import ElementTree

MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_COLUMNS = 16_384

# Cell values that are treated as missing.
MISSING_MARKERS = frozenset({"", "NA", "N/A", "NULL"})

# Most control characters are invalid in XML, so workbooks escape them as _xHHHH_. Literal text that
# looks like an escape sequence has its underscore escaped the same way.
_ESCAPED_CHAR_PATTERN = re.compile(r"_x(00[0-9A-Fa-f]{2}|[Ff]{3}[EFef])_")
_NEEDS_ESCAPE_PATTERN = re.compile(
    r"[\x00-\x08\x0b-\x1f\ufffe\uffff_](?:(?<!_)|(?=x[0-9A-Fa-f]{4}))"
)
_PRINTABLE_BYTES = b"\t\n" + bytes(range(0x20, 0x100))

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
        "</Types>"
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships"><Relationship Id="rId1" '
        f'Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships"><Relationship Id="rId1" '
        f'Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    ),
}
_BYTES_PER_READ = 1 << 14
_ROWS_PER_WRITE = 1000
_MAX_SMALL_SHEET_BYTES = 1 << 20


class UnreadableWorkbook(Exception):
    """Raised when the bytes cannot be parsed as a workbook. The message is a short reason code."""


class SheetRow(NamedTuple):
    """A worksheet row: its number, its cell text starting at column A, and per-cell numeric flags."""

    row_no: int
    cells: list[str | None]
    numeric: list[bool]


def read_first_sheet(content: bytes | None) -> Iterator[SheetRow]:
    """Yield the non-empty rows of the first sheet in tab order. Corruption may raise at any row."""
    if not content:
        raise UnreadableWorkbook("no_body")
    if not content.startswith(b"PK"):
        raise UnreadableWorkbook("not_a_workbook")
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            workbook = list(
                _find_related_parts(package, "", "officeDocument").values()
            )[0]
            sheets = _find_related_parts(package, workbook, "worksheet")
            tabs = ElementTree.fromstring(package.read(workbook)).iterfind(
                "{*}sheets/{*}sheet"
            )
            rel_ids = [
                value
                for tab in tabs
                for key, value in tab.items()
                if key.endswith("}id")
            ]
            first_sheet = [sheets[rel_id] for rel_id in rel_ids if rel_id in sheets][0]
            shared_strings = [
                _extract_text(item, item.tag.removesuffix("si"))
                for part in _find_related_parts(
                    package, workbook, "sharedStrings"
                ).values()
                for item in _iter_children(package, part, "{*}sst")
            ]
            rows = _iter_children(package, first_sheet, "{*}worksheet/{*}sheetData")
            yield from _rows(rows, shared_strings)
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableWorkbook("damaged") from error


def _find_related_parts(
    package: zipfile.ZipFile, part: str, rel_type: str
) -> dict[str, str]:
    """Return the target paths of ``part``'s ``rel_type`` relationships, keyed by relationship id."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: urljoin(f"/{part}", rel.attrib["Target"]).lstrip("/")
        for rel in rels
        if rel.attrib["Type"].endswith(f"/{rel_type}")
    }


def _iter_children(
    package: zipfile.ZipFile, part: str, path: str
) -> Iterator[ElementTree.Element]:
    """Stream the children of the element at ``path`` without loading the whole XML part."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    parent = None
    with package.open(part) as stream:
        while chunk := stream.read(_BYTES_PER_READ):
            parser.feed(chunk)
            parent = document.find(path)
            if parent is not None:
                # The last child may not be fully parsed yet.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from () if parent is None else parent


def _extract_text(item: ElementTree.Element, namespace: str) -> str:
    """Extract a string item's text, concatenating rich text runs and skipping phonetic hints."""
    text_tag = f"{namespace}t"
    text = item.findtext(text_tag, "")
    if len(item) > 1 or not text:
        text += "".join(
            run.findtext(text_tag, "") for run in item.findall(f"{namespace}r")
        )
    if "_x" in text:
        return _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return text


def _rows(
    elements: Iterable[ElementTree.Element], shared_strings: list[str]
) -> Iterator[SheetRow]:
    row_no = 0
    for element in elements:
        row_no = int(element.get("r", row_no + 1))
        row = _parse_row(element, row_no, shared_strings)
        if row.cells:
            yield row


def _parse_row(
    element: ElementTree.Element, row_no: int, shared_strings: list[str]
) -> SheetRow:
    namespace = element.tag.removesuffix("row")
    value_tag = f"{namespace}v"
    string_tag = f"{namespace}is"
    cells, numeric = [], []
    col_no = 0
    for cell in element:
        address = cell.get("r")
        cell_type = cell.get("t", "n")
        col_no = _column_number(address.rstrip("0123456789")) if address else col_no + 1
        inline = cell.find(string_tag)
        text = (
            cell.findtext(value_tag, "")
            if inline is None
            else _extract_text(inline, namespace)
        )
        if cell_type == "s" and text:
            text = shared_strings[int(text)]
        if text in MISSING_MARKERS:
            continue
        if not (
            0 < row_no <= MAX_SHEET_ROWS and len(cells) < col_no <= MAX_SHEET_COLUMNS
        ):
            raise ValueError(f"cell out of place in row {row_no}")
        while len(cells) < col_no - 1:
            cells.append(None)
            numeric.append(False)
        cells.append(text)
        numeric.append(cell_type == "n")
    return SheetRow(row_no, cells, numeric)


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def pack_workbook(rows: Iterable[bytes]) -> bytes:
    """Build a workbook with one sheet, ``Sheet1``, from each row's UTF-8 encoded ``<c>`` elements.

    The current time is not stored, so the output is byte-for-byte deterministic.
    """
    elements = (
        b'<row r="%d">%b</row>' % numbered_row
        for numbered_row in enumerate(rows, start=1)
    )
    chunks = map(
        _escape_invalid_xml_chars,
        iter(lambda: b"".join(islice(elements, _ROWS_PER_WRITE)), b""),
    )
    header = f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode()
    footer = b"</sheetData></worksheet>"
    first_chunk = next(chunks, b"")
    second_chunk = next(chunks, b"")
    if second_chunk or len(first_chunk) > _MAX_SMALL_SHEET_BYTES:
        return _build_package(
            chain([header, first_chunk, second_chunk], chunks, [footer])
        )
    return _build_small_package(header + first_chunk + footer)


def _build_package(sheet_chunks: Iterable[bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as package:
        for name, content in _FIXED_PARTS.items():
            package.writestr(zipfile.ZipInfo(name), content)
        with package.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as sheet:
            sheet.writelines(sheet_chunks)
    return buffer.getvalue()


# An empty workbook template and the offsets of its ZIP records: the sheet's local file header, the
# central directory, and the sheet's central directory entry.
_EMPTY_PACKAGE = _build_package([])
_SHEET_HEADER_OFFSET = _EMPTY_PACKAGE.rindex(b"PK\3\4")
_DIRECTORY = _EMPTY_PACKAGE.index(b"PK\1\2")
_SHEET_ENTRY = _EMPTY_PACKAGE.rindex(b"PK\1\2")
_SHEET_DATA_OFFSET = _DIRECTORY - len(zlib.compress(b"", 1, -zlib.MAX_WBITS))


def _build_small_package(sheet: bytes) -> bytes:
    """Fast path for ``_build_package``: patch the sheet, checksum and sizes into the template."""
    package = bytearray(_EMPTY_PACKAGE)
    checksum = zlib.crc32(sheet)
    compressed = zlib.compress(sheet, 1, -zlib.MAX_WBITS)
    struct.pack_into("<I", package, _SHEET_HEADER_OFFSET + 14, checksum)
    struct.pack_into(
        "<QQ", package, _SHEET_DATA_OFFSET - 16, len(sheet), len(compressed)
    )
    struct.pack_into(
        "<III", package, _SHEET_ENTRY + 16, checksum, len(compressed), len(sheet)
    )
    struct.pack_into(
        "<I", package, len(package) - 6, _SHEET_DATA_OFFSET + len(compressed)
    )
    package[_SHEET_DATA_OFFSET:_DIRECTORY] = compressed
    return bytes(package)


def _escape_invalid_xml_chars(xml: bytes) -> bytes:
    """Escape characters that are invalid in XML. Three cheap scans let most text skip the regex."""
    if not (
        xml.translate(None, _PRINTABLE_BYTES) or b"_x" in xml or b"\xef\xbf" in xml
    ):
        return xml
    return _NEEDS_ESCAPE_PATTERN.sub(
        lambda match: f"_x{ord(match[0]):04X}_", xml.decode()
    ).encode()
