import io
import zipfile
from xml.sax.saxutils import escape

import pytest
from hypothesis import given
from hypothesis import strategies as st
from cutline.formats.xlsx import (
    MISSING_MARKERS,
    UnreadableWorkbook,
    pack_workbook,
    read_first_sheet,
)
from tests import made_up

SNIPPETS = st.sampled_from(
    [
        "12",
        " \n",
        "&nbsp;&lt;td&gt;&#20998;",
        "a < b",
        "<br>",
        "<b title='x>y'>粗</b>",
        "<track>",
        "<!-- </table><td> -->",
        "<script>'</td></table>'</script>",
    ]
)


def html_element_strategy(tags, contents):
    inner = st.lists(contents, max_size=3).map("".join)
    return st.builds('<{0} class="a">{1}</{0}>'.format, st.sampled_from(tags), inner)


def html_table_strategy(contents):
    return html_element_strategy(
        ["table", "TABLE"],
        html_element_strategy(
            ["tr"], html_element_strategy(["td", "TD", "th"], contents)
        ),
    )


def test_reads_all_cell_encodings():
    body = made_up.make_workbook_from_xml(
        '<row r="1"><c r="A1"><v>985</v></c><c r="C1" t="s"><v>0</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2" s="3"/></row>'
        '<row r="7"><c r="B7" t="inlineStr"><is><r><t>00</t></r></is></c>'
        '<c t="str"><f>A1</f><v>x</v></c></row><row><c r="AA8"><v>2.5</v></c></row>',
        "<si><r><rPr><b/></rPr><t> a</t></r><r><t>b_x000D_</t></r><rPh><t>hint</t></rPh></si>"
        "<si><t>N/A</t></si>",
    )
    assert list(read_first_sheet(body)) == [
        (1, ["985", None, " ab\r"], [True, False, False]),
        (7, [None, "00", "x"], [False, False, False]),
        (8, [None] * 26 + ["2.5"], [False] * 26 + [True]),
    ]


@pytest.mark.parametrize(
    ("body", "reason"),
    [
        # All of these inputs are intentionally invalid.
        (None, "no_body"),
        (b"<html>503</html>", "not_a_workbook"),
        (made_up.make_workbook([["a"]])[:200], "damaged"),
        (made_up.make_workbook_from_xml("<row><c><v>1</v></c></row><row>"), "damaged"),
        (made_up.make_workbook_from_xml('<row><c t="s"><v>9</v></c></row>'), "damaged"),
        (
            made_up.make_workbook_from_xml('<row><c r="ZZZZZZ1"><v>9</v></c></row>'),
            "damaged",
        ),
    ],
    ids=["null", "html", "truncated", "bad xml", "no such string", "no such column"],
)
def test_unreadable_workbook_raises_with_reason(body, reason):
    with pytest.raises(UnreadableWorkbook, match=reason):
        list(read_first_sheet(body))


@given(
    st.lists(st.text() | st.sampled_from(["_x0041_", "_x005F", "_", "\r"])).map("".join)
)
def test_text_round_trips_through_workbook(text):
    cell = f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
    rows = read_first_sheet(pack_workbook([cell.encode()]))
    assert [row.cells for row in rows] == ([] if text in MISSING_MARKERS else [[text]])


def test_reads_all_rows_of_sheet_larger_than_read_buffer():
    values = list(range(5000))
    rows = read_first_sheet(
        made_up.make_workbook([[value, f"text {value}"] for value in values])
    )
    assert [row.cells for row in rows] == [
        [str(value), f"text {value}"] for value in values
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 1000])
def test_small_workbook_bypasses_zipfile_with_identical_output(monkeypatch, n_rows):
    with monkeypatch.context() as patch:
        patch.delattr(zipfile, "ZipFile")
        body = pack_workbook(b"<c><v>%d</v></c>" % n for n in range(n_rows))
    archive = zipfile.ZipFile(io.BytesIO(body))
    repacked = io.BytesIO()
    *static_parts, sheet = archive.namelist()
    with zipfile.ZipFile(
        repacked, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as package:
        for name in static_parts:
            package.writestr(zipfile.ZipInfo(name), archive.read(name))
        with package.open(sheet, "w", force_zip64=True) as part:
            part.write(archive.read(sheet))
    assert body == repacked.getvalue()
    assert [row.cells for row in read_first_sheet(body)] == [
        [str(n)] for n in range(n_rows)
    ]
