"""Naive reference implementations of parsers and rules that share no code with the library."""

import io
import re
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from pathlib import Path
from xml.dom import minidom
from xml.etree.ElementTree import Element, SubElement

from tests import made_up

_NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def whole(text: str | None) -> int | None:
    return int(text) if re.fullmatch(r"[0-9]{1,9}", text or "") else None


def number(text: str | None) -> float | None:
    is_number = _NUMBER_PATTERN.fullmatch(text or "") and abs(float(text)) != float(
        "inf"
    )
    return float(text) if is_number else None


def untagged(name: str) -> str:
    return re.sub(r"[(\[（【][^)\]）】\n]*[)\]）】]", "", name)


def get_latest_records(
    rows: list[dict], keys: list[str], order_by: list[str]
) -> list[dict]:
    sorted_rows = sorted(rows, key=lambda row: [row[name] for name in order_by])
    return list(
        {tuple(row[name] for name in keys): row for row in sorted_rows}.values()
    )


def read_choice_lists(data_dir):
    """Return each student's ordered choices, left-joined to the programme pool."""
    pool_by_id = {
        row["pool_id"]: row for row in made_up.read_rows(data_dir, "programme_pool")
    }
    choices_by_student = defaultdict(list)
    choices = made_up.read_rows(data_dir, "filed_choices")
    for choice in sorted(choices, key=lambda row: (row["choice_no"], row["choice_id"])):
        choices_by_student[choice["student_id"]].append(
            {**pool_by_id.get(choice["pool_id"], {}), **choice}
        )
    return choices_by_student


class _HtmlTreeParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.path = [Element("page")]

    def handle_starttag(self, tag, attrs):
        self.path.append(SubElement(self.path[-1], tag))

    def handle_endtag(self, tag):
        if tag in [element.tag for element in self.path]:
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "text").text = data


def parse_html_table(html: str) -> tuple[list[str], list[list[str]]] | None:
    parser = _HtmlTreeParser()
    parser.feed(html)
    parser.close()
    table = parser.path[0].find(".//table")
    if table is None:
        return None
    headers = ["".join(cell.itertext()) for cell in table.iter("th")]
    rows = [
        ["".join(td.itertext()).strip() for td in tr.iter("td")]
        for tr in table.iter("tr")
    ]
    return headers, rows


def validate_page(page: dict) -> tuple[str, list[str], list[list]]:
    """Return a page's status, headers and data rows, parsing two-track cells as integers."""
    if not page["body"]:
        return "no_body", [], []
    table = parse_html_table(page["body"].decode(errors="replace"))
    if table is None:
        return "no_table", [], []
    is_two_track = page["layout"] == "two_track"
    headers = table[0] or ["Score Range", "Number of Students", "Cumulative Number"]
    rows, width = (table[1][2:], 5) if is_two_track else (table[1][1:], len(headers))
    if max(map(len, rows), default=None) != width:
        return "wrong_width", headers, rows
    rows = [row + [None] * (width - len(row)) for row in rows]
    if is_two_track:
        rows = [
            [
                whole((label or "").split("及以上")[0]),
                *(whole(count or "0") for count in counts),
            ]
            for label, *counts in rows
        ]
    return (
        "bad_cell" if is_two_track and any(None in row for row in rows) else "ok",
        headers,
        rows,
    )


def compute_histogram(page: dict) -> Counter:
    """Count a two-track page's candidates by track and score bucket; empty for an invalid page."""
    status, _, rows = validate_page(page)
    histogram = Counter()
    for score, physics, _, history, _ in rows if status == "ok" else []:
        if score >= 300:
            histogram["physics", score - score % 5] += physics
            histogram["history", score - score % 5] += history
    return histogram


@dataclass
class Sheet:
    """Non-empty worksheet cells: headers by column number, data by row and column number."""

    headers: dict[int, str]
    rows: dict[int, dict[int, str]]
    numeric: set[tuple[int, int]]

    def under(self, *headers: str) -> dict[int, list[str | None]]:
        first_col_by_header = {
            header: col_no for col_no, header in reversed(self.headers.items())
        }
        return {
            row_no: [row.get(first_col_by_header.get(header)) for header in headers]
            for row_no, row in self.rows.items()
        }


def parse_sheet(body: bytes | None) -> Sheet | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(body or b""))
    except zipfile.BadZipFile:
        return None

    def find_elements(part: str, tag: str) -> list:
        exists = part in archive.namelist()
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if exists
            else []
        )

    def get_text(node, tag: str) -> str:
        elements = node.getElementsByTagName(tag)
        return "".join(
            child.data for element in elements for child in element.childNodes
        )

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    first_sheet_path = targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ]
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows, numeric_cells = {}, set()
    for row in find_elements("xl/" + first_sheet_path.removeprefix("/xl/"), "row"):
        for col_no, cell in enumerate(row.childNodes, 1):
            row_no = int(row.getAttribute("r"))
            cell_type = cell.getAttribute("t")
            if cell.hasAttribute("r"):
                col_no = ord(cell.getAttribute("r")[0]) - ord("A") + 1
            value = get_text(cell, "t") + get_text(cell, "v")
            value = shared_strings[int(value)] if cell_type == "s" else value
            if value not in ("", "NA", "N/A", "NULL"):
                rows.setdefault(row_no, {})[col_no] = value
                if not cell_type:
                    numeric_cells.add((row_no, col_no))
    return Sheet(rows.pop(1, {}), rows, numeric_cells)


def read_local_files(directory: str, suffix: str) -> dict[str, bytes]:
    """Recursively read local files ending in ``suffix``, keyed by relative path."""
    paths = Path(directory).rglob(f"*{suffix}")
    return {str(path.relative_to(directory)): path.read_bytes() for path in paths}


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]
