"""Test data generators. All names, pages and workbooks are synthetic, including corrupt ones."""

import io
import random
import zipfile
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cutline.schemas import STRENGTHS, TABLES, UPLOAD_HEADERS

# Shortly before a UTC new year, so that dates and years differ between time zones.
START = datetime(2023, 12, 31, 20, tzinfo=UTC)

_TRACKS = ["physics", "history"]
_SCHOOLS = ["甲大学", "乙学院", "丙（北）大学", "丁理工大学", "", None]
_SCHOOL_NAME_VARIANTS = [
    *_SCHOOLS,
    "甲大学[公办]",
    "甲大学(a(b)c)",
    "乙学院（x\ny）",
    "丁理工大 学",
    "(只)",
]
_CODES = ["0012", "12", "0013", "0014", "0015", None]
_MAJORS = ["法学", "a<b>&c", "Ｚ学", "𠀀学", "zoology", " 法学", "", None]
_NOTES = [None, "", "NA", " two\nlines\r\n", "_x0041_\x01", "<&>" * 900]
_RANK_TEXTS = [
    "5e4",
    " 50000 ",
    "+49000",
    "51000.",
    "50999.5",
    "51000.5",
    ".5",
    "-3",
    "0",
    "1e300",
]
_INVALID_RANK_TEXTS = [
    "新增",
    "1,200",
    "12d",
    "NaN",
    "1e999",
    "５００００",
    "50000\n",
    "",
    None,
]
_SCORES = [None, 0, 299, 300, 304, 305, 500, 501, 502, 640, 999]
_BOUNDS = [None, -500, 1, 49_000, 50_000, 51_000, 999_999_999, 2**62]
_CELLS = ["", None, "0", "7", " 12\t", "3\xa0", "\N{IDEOGRAPHIC SPACE}19", "000000026"]
_INVALID_CELLS = ["-", "12*", "１２", "1234567890", "1 2", "\x1c4"]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the table's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table])), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table to a Parquet file in ``folder`` and return the directory path."""
    for table, rows in tables.items():
        write_rows(folder / f"{table}.parquet", table, rows)
    return str(folder)


def drop(data_dir: str | Path, name: str, body: bytes) -> Path:
    """Write a file to the data directory's inbox and return its path."""
    path = Path(data_dir, "inbox", name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(body)
    return path


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def make_workbook_from_xml(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build a workbook from raw XML. The first tab is sheet2.xml; sheet1.xml is a dummy sheet."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        items = [
            f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
            for i, (kind, target) in enumerate(targets)
        ]
        return f"<Relationships>{''.join(items)}</Relationships>"

    sheet_template = (
        f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>%s</sheetData></worksheet>'
    )
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="data" r:id="r1"/><sheet name="decoy" r:id="r0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": sheet_template
        % '<row r="1"><c r="A1"><v>0</v></c></row>',
        "xl/worksheets/sheet2.xml": sheet_template % sheet_data,
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_workbook(rows: list[list]) -> bytes:
    """Build a workbook with shared-string and numeric cells, omitting None values."""
    shared_strings, xml = [], ""
    for row_no, row in enumerate(rows, 1):
        xml += f'<row r="{row_no}">'
        for letter, value in zip("ABCDEFGHIJKLMNOPQRSTUVWXYZ", row):
            if isinstance(value, str):
                xml += f'<c r="{letter}{row_no}" t="s"><v>{len(shared_strings)}</v></c>'
                shared_strings.append(f"<si><t>{escape(value)}</t></si>")
            elif value is not None:
                xml += f'<c r="{letter}{row_no}"><v>{value}</v></c>'
        xml += "</row>"
    return make_workbook_from_xml(xml, "".join(shared_strings))


def make_page(rows: list[list], headers: list[str] | None = None) -> bytes:
    """Build an HTML page with a table. If ``headers`` is None, use two placeholder header rows."""
    header_html = "<tr><td>a</td></tr><tr></tr>"
    if headers is not None:
        header_html = "<tr>" + "".join(f"<th>{name}</th>" for name in headers) + "</tr>"
    html_rows = [
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    ]
    return f"<html><!-- <table> --><TABLE>{header_html}{''.join(html_rows)}</TABLE></html>".encode()


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small versions of all input tables with nulls, ties, duplicates and extreme values."""
    rng = random.Random(seed)
    choice = rng.choice
    updates = [_make_update(rng, update_id) for update_id in range(120)]
    requests = [_make_request(rng, request_id) for request_id in range(150)]
    return {
        "admission_plans": [
            {
                "plan_id": plan_id,
                **_make_market(rng),
                **_plan(rng),
                "note": choice(_NOTES),
            }
            for plan_id in range(400)
        ],
        "school_listings": [
            {"listing_id": i, **_make_market(rng), **_make_school_listing(rng)}
            for i in range(60)
        ],
        "cutoff_scores": [
            {**_make_market(rng), **_make_cutoff(rng)} for _ in range(900)
        ],
        "score_ranks": [{**_make_market(rng), **_rank(rng)} for _ in range(220)],
        "score_sheets": [
            {"line_id": i, **_make_market(rng), **_make_score_row(rng)}
            for i in range(250)
        ],
        "programme_pool": [
            {"pool_id": i, **_make_market(rng), **_make_pool_row(rng)}
            for i in range(260)
        ],
        "pool_updates": updates + rng.sample(updates, 25),
        "student_requests": requests + rng.sample(requests, 25),
        "filed_choices": [_make_choice(rng, choice_id) for choice_id in range(400)],
        "score_pages": _make_pages(rng),
        "workbook_files": _make_uploads(rng),
        "student_profiles": [
            _make_profile(rng, student_id) for student_id in range(0, 100, 2)
        ],
        "graduate_surveys": [_make_survey(rng, survey_id) for survey_id in range(150)],
    }


def _make_market(rng: random.Random) -> dict:
    return {
        "area_id": rng.choice([1, 1, 1, 2, 3]),
        "exam_year": rng.choice([2020, 2022, 2023, 2023, 2024]),
        "track": rng.choice(_TRACKS),
    }


def _make_programme(rng: random.Random) -> dict:
    return {
        "school_code": rng.choice(_CODES),
        "school_name": rng.choice(_SCHOOL_NAME_VARIANTS),
        "major_code": rng.choice(["01", "1", None]),
        "major_name": rng.choice(_MAJORS),
        "seats": rng.choice([None, -1, 0, 1, 1, 1, 2, 3, 2**31 - 1]),
        "tuition": rng.choice(
            [None, 0, 1000, 4999, 5000, 5000, 5001, 25_000, 2**31 - 1]
        ),
    }


def _plan(rng: random.Random) -> dict:
    return {
        **_make_programme(rng),
        "note": "注",
        "second_subject": rng.choice(
            ["不限", "化学", "生物和化学", "地理或化学", "化学或", " 不限", None]
        ),
        "plan_type": rng.choice(["非定向"] * 9 + ["定向", None]),
        "batch": rng.choice(["本科批"] * 9 + ["本科提前批", None]),
        "category": rng.choice(
            ["物理类", "历史类", "物理或历史", "物理或历史", "艺术", None]
        ),
        "duration_years": rng.choice([4, 5, None]),
    }


def _make_school_listing(rng: random.Random) -> dict:
    flags = ["is_capital", "is_985", "is_211", "is_double_first"]
    return {
        "school_code": rng.choice(_CODES),
        "school_name": rng.choice(_SCHOOLS),
        "province": rng.choice(["东省", "西省", "", None]),
        "city": rng.choice(["南市", "北市", None]),
        **{flag: rng.choice(["是", "是", "是 ", "否", None]) for flag in flags},
    }


def _make_cutoff(rng: random.Random) -> dict:
    return {**_make_programme(rng), "cutoff_score": rng.choice(_SCORES)}


def _rank(rng: random.Random) -> dict:
    ranks = [
        None,
        -1,
        0,
        50_000,
        rng.randrange(48_000, 52_000),
        rng.randrange(1, 99_000),
    ]
    return {"score": rng.choice(_SCORES), "score_rank": rng.choice(ranks)}


def _make_score_row(rng: random.Random) -> dict:
    labels = [
        " 690及以上\n",
        "220及以下",
        "690 及以上",
        "分数",
        "",
        None,
        *map(str, range(296, 312)),
    ]
    count_columns = ["physics_count", "physics_cum", "history_count", "history_cum"]
    cells = {name: rng.choice(_CELLS * 12 + _INVALID_CELLS) for name in count_columns}
    return {"score_label": rng.choice(labels), **cells}


def _make_pool_row(rng: random.Random) -> dict:
    edge_case_ranks = [
        rng.choice(_RANK_TEXTS),
        rng.choice(_INVALID_RANK_TEXTS),
        "49500",
        "49500",
    ]
    random_ranks = [
        str(rng.randrange(0, 200_000, 500)),
        str(rng.randrange(45_000, 55_000, 250)),
    ]
    return {
        **_make_programme(rng),
        "last_year_rank": rng.choice(edge_case_ranks + random_ranks),
    }


def _make_boundary_timestamps(rng: random.Random) -> tuple[datetime, datetime]:
    """Return event and arrival times on or just after the half-hour boundaries the jobs use."""
    jitter = timedelta(microseconds=rng.choice([0, 0, 1]))
    event_time = (
        START
        + timedelta(days=rng.randrange(2), minutes=30 * rng.randrange(12))
        + jitter
    )
    return event_time, event_time + timedelta(hours=rng.choice([0, 1, 70])) + jitter


def _make_update(rng: random.Random, update_id: int) -> dict:
    changed_at, received_at = _make_boundary_timestamps(rng)
    return {
        "update_id": update_id,
        "pool_id": rng.choice([7, rng.randrange(200, 290), rng.randrange(200, 290)]),
        "withdrawn": rng.random() < 0.25,
        **_make_market(rng),
        **_make_pool_row(rng),
        "changed_at": changed_at,
        "received_at": received_at,
    }


def _make_request(rng: random.Random, request_id: int) -> dict:
    submitted_at, received_at = _make_boundary_timestamps(rng)
    lower_bound = rng.randrange(0, 120_000, 500)
    rank_range = rng.choice(
        [(49_000, 51_000), (lower_bound, lower_bound + 1500), rng.choices(_BOUNDS, k=2)]
    )
    return {
        "request_id": request_id,
        "student_id": rng.choice([5, rng.randrange(-3, 90), rng.randrange(90)]),
        "student_name": rng.choice(
            ["同名", "../a\\b\n:*", "😀" * 50, "x.more/2", "", None]
        ),
        "area_id": rng.choice([1, 1, 1, 2, 3, 4]),
        "subject_group": rng.choice(["理", "理科", "文", "文科"] * 3 + ["理 ", None]),
        "student_rank": rng.choice([None, -1, 49_500, 49_625, 49_750, lower_bound]),
        "rank_lo": rank_range[0],
        "rank_hi": rank_range[1],
        "submitted_at": submitted_at,
        "received_at": received_at,
    }


def _make_choice(rng: random.Random, choice_id: int) -> dict:
    return {
        "choice_id": choice_id,
        "student_id": rng.choice([5, rng.randrange(-3, 70), rng.randrange(70)]),
        "student_rank": rng.choice(
            [None, None, 0, -4, 49_500, rng.randrange(1, 99_000)]
        ),
        "choice_no": rng.randrange(-1, 9),
        "pool_id": rng.choice(
            [None, 999, 7, rng.randrange(260), *rng.choices(range(25), k=6)]
        ),
        "reached": rng.choice([True, False, None]),
    }


def _make_profile(rng: random.Random, student_id: int) -> dict:
    interests = rng.choices(
        ["法学", " zoo ", "钓鱼", "学", "", None], k=rng.randrange(4)
    )
    strengths = {name: rng.choice([None, 0, 1, 2, 4, 5, 100]) for name in STRENGTHS}
    return {
        "student_id": student_id,
        "interests": rng.choice([interests] * 5 + [None]),
        "strengths": rng.choice([strengths] * 5 + [{}, None]),
    }


def _make_survey(rng: random.Random, survey_id: int) -> dict:
    names = ["Ｚ业", "𠀀业", "a", None]
    counts = [None, -1, 0, 5, 10, 10, 2**31 - 1]
    industries = [
        {"industry": rng.choice(names), "hires": rng.choice(counts)} for _ in range(4)
    ]
    return {
        "survey_id": survey_id,
        "class_year": rng.choice([2019, 2021, 2022, 2023]),
        "major_name": rng.choice(_MAJORS[3:]),
        **{
            name: rng.choice(counts)
            for name in ("graduates", "employed", "monthly_pay")
        },
        "industries": rng.choice([industries, [None, *industries], [], None]),
    }


def _make_pages(rng: random.Random) -> list[dict]:
    def make_score_rows() -> list[list]:
        counts = ["", "&nbsp;4", "<b>0</b>", 17]
        return [[score, *rng.choices(counts, k=4)] for score in range(296, 311)]

    nested_table = "<table><tr><td>注</td><td>a&amp;b</td></tr></table>"
    two_track_bodies = [
        *[
            make_page([["690及以上", 1, 1, 2, 2], *make_score_rows(), [300, 5]])
            for _ in range(6)
        ],
        make_page([[200, 1, 1, 1, 1]]),
        make_page([*make_score_rows(), ["220及以下", 1, 1, 1, 1]]),
        make_page([*make_score_rows(), [300, "-"]]),
        make_page([*make_score_rows(), []]),
        make_page([*make_score_rows(), [1, 2, 3, 4, 5, 6]]),
        make_page(make_score_rows())[:-20] + b"<!-- \xff",
    ]
    headed_bodies = [
        make_page([[1, 2, 3], ["", 5], [nested_table]], [" 分数", "人数", "人数"]),
        make_page([[1, 2, b"\xe5\x88".decode(errors="replace")], []], []),
        make_page([[1, 2, 3]], ["a", "b", "c"]).replace(b"2", b"\xff2"),
        make_page([[1, 2]], ["a", "b", "c"]),
    ]
    invalid_bodies = [
        None,
        b"",
        b"<script>'<table>'</script>",
        make_page([]),
        b"<table>",
    ]
    bodies = [("two_track", body) for body in two_track_bodies + invalid_bodies]
    bodies += [("headed", body) for body in headed_bodies + invalid_bodies] + [
        ("other kind", headed_bodies[0])
    ]
    return [
        {
            "page_id": page_id,
            "url": f"https://scores.example/{page_id % 5}",
            **_make_market(rng),
            "layout": layout,
            "fetched_at": START + timedelta(hours=rng.randrange(3)),
            "body": body,
        }
        for page_id, (layout, body) in enumerate(bodies)
    ]


def _make_upload_body(
    rng: random.Random, kind: str, without: str | None = None
) -> bytes:
    factories = dict(
        plan=_plan,
        schools=_make_school_listing,
        cutoffs=_make_cutoff,
        ranks=_rank,
        pool=_make_pool_row,
    )
    columns = [
        name for name, header in UPLOAD_HEADERS[kind].items() if header != without
    ]
    rng.shuffle(columns)
    headers = [UPLOAD_HEADERS[kind][name] for name in columns]
    rows = [
        [int(text) if text.isdigit() else text for text in headers]
        + [None, headers[0], "空"]
    ]
    for _ in range(60):
        record = factories[kind](rng)
        cells = [
            rng.choice([record[name]] * 30 + ["待定", "N/A", 12, 2.5])
            for name in columns
        ]
        rows.append(rng.choice([[*cells, "no header", "second"]] * 9 + [[], ["NULL"]]))
    return make_workbook(rows)


def _make_uploads(rng: random.Random) -> list[dict]:
    """Generate uploads. Areas 1 to 3 are complete; every other area covers one failure mode."""
    files = [("plan", None), *product(["schools", "cutoffs", "ranks", "pool"], _TRACKS)]
    missing_headers = {
        (3, "history"): "211",
        (4, "history"): "211",
        (4, "physics"): "211",
        (5, None): "学制",
    }
    uploads = []

    def add_upload(
        area_id: int, kind: str, track: str | None, body: bytes | None, hour: int = 5
    ) -> None:
        uploads.append(
            {
                "file_id": len(uploads),
                "file_name": f"{area_id}/{kind} {track}.xlsx",
                "area_id": area_id,
                "exam_year": 2024 if kind == "plan" else 2023,
                "file_kind": kind,
                "track": track,
                "uploaded_at": START + timedelta(hours=hour),
                "body": body,
            }
        )

    for area_id in range(1, 7):
        for kind, track in files:
            add_upload(
                area_id,
                kind,
                track,
                _make_upload_body(rng, kind, missing_headers.get((area_id, track))),
            )
    for kind, track in files:
        add_upload(
            1, kind, track, _make_upload_body(rng, kind), hour=rng.choice([4, 5, 6])
        )
        add_upload(
            6,
            kind,
            track,
            rng.choice([None, b"", b"<html>", _make_upload_body(rng, kind)[:400]]),
        )
    add_upload(
        4,
        "cutoffs",
        "physics",
        make_workbook([list(UPLOAD_HEADERS["cutoffs"].values())]),
    )
    add_upload(
        5, "cutoffs", "physics", _make_upload_body(rng, "cutoffs", without="投档分")
    )
    add_upload(7, "pool", "physics", make_workbook([]))
    add_upload(8, "letter", None, make_workbook([[], ["no header row"]]))
    return uploads
