import pytest

from cutline.plans import crawl
from cutline.sinks.destination import Destination
from cutline.sources.documents import PAGES
from tests import made_up, plain
from tests.comparison import assert_same_rows


def read_validated_pages(data_dir, layout):
    """Return the key, validation status, names and rows for each page with the given layout."""
    return [
        (
            (page["page_id"], page["area_id"], page["exam_year"]),
            *plain.validate_page(page),
        )
        for page in made_up.read_rows(data_dir, "score_pages")
        if page["layout"] == layout
    ]


def get_rejected_pages(pages):
    return [(*key, status) for key, status, _, _ in pages if status != "ok"]


@pytest.mark.parametrize("output", [".", "elsewhere"])
def test_fetch_records_every_url_including_failures(
    spark, tmp_path, output, either_size
):
    destination = Destination(spark, str(tmp_path / output))
    metadata = {
        "area_id": 1,
        "exam_year": 2024,
        "layout": "headed",
        "fetched_at": made_up.START,
    }
    stored = [
        (3, "same", b"old"),
        (9, "same", b"same"),
        (5, "new", b"old"),
        (6, "dead", b"old"),
    ]
    pages = [
        {**metadata, "page_id": page_id, "url": url, "body": body}
        for page_id, url, body in stored
    ]
    data_dir = made_up.write_tables(tmp_path, score_pages=pages)

    def fake_fetch(url):
        if url == "dead":
            raise ConnectionError("no reply")
        return url.encode()

    def run_crawl():
        responses_df = crawl.score_page_fetch(
            spark, data_dir, fetch=fake_fetch, to=destination
        )
        return responses_df.select("page_id", "url", "is_changed", "error")

    def generate_expected_rows(first_id, is_changed):
        yield first_id, "dead", None, "ConnectionError: no reply"
        yield first_id + 1, "new", is_changed, None
        yield first_id + 2, "same", False, None

    assert_same_rows(run_crawl(), generate_expected_rows(10, is_changed=True))
    assert_same_rows(run_crawl(), generate_expected_rows(13, is_changed=False))
    bodies_df = PAGES.read(spark, destination.uri).select("body")
    assert_same_rows(
        bodies_df, [(None,), (b"new",), (b"same",)] * 2 + [row[2:] for row in stored]
    )
