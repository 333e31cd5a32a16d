"""Job that re-crawls the score pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit

from cutline.operators.ordered import with_global_row_number
from cutline.operators.selection import latest_per_key
from cutline.schemas import TABLES
from cutline.sinks.archive import Archive, body_digest
from cutline.sinks.destination import Destination
from cutline.sources.documents import PAGES
from cutline.sources.pages import FETCH_ORDER
from cutline.sources.web import Fetcher, fetch_pages, http_get
from cutline.storage import materialize

_SITES_SCHEMA = "url string, area_id bigint, exam_year int, layout string"


def score_page_fetch(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: str = "",
    fetch: Fetcher = http_get,
    to: Destination | None = None,
) -> DataFrame:
    """Re-fetch every known URL and append the responses to the crawl archive with new page ids.

    Responses are appended to ``score_pages`` at the destination, ideally the data directory itself;
    any other destination is first seeded with a copy of the existing crawl. ``sites`` is an optional
    CSV file of additional URLs, with the header ``url,area_id,exam_year,layout``. An unreachable
    site is stored without a body and does not fail the job. Returns each response's size or
    ``error``, and whether the page has changed.
    """
    if not sites and not PAGES.is_in(spark, data_dir):
        raise FileNotFoundError(
            f"{data_dir} holds no crawl; give a list of sites to start one"
        )
    archive = Archive(spark, PAGES, data_dir, (to or Destination(spark)).uri)
    crawl_entries = archive.entries()
    if sites:
        seed_urls = spark.read.csv(
            sites, _SITES_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
        )
        crawl_entries = crawl_entries.unionByName(seed_urls, allowMissingColumns=True)

    urls = latest_per_key(crawl_entries, ["url"], FETCH_ORDER).drop(*FETCH_ORDER)
    urls_with_ids = with_global_row_number(
        urls, ["url"], "page_id", after=archive.last_id()
    )
    responses = materialize(fetch_pages(urls_with_ids, fetch))
    archive.add(responses)
    is_changed = body_digest() != coalesce("digest", lit(""))
    return responses.select(
        *TABLES[PAGES.name].names[:-1],
        length("body").alias("n_bytes"),
        is_changed.alias("is_changed"),
        "error",
    )
