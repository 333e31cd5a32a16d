"""Streaming ingestion of workbooks and pages, where newer versions replace older ones.

Each row stores the timestamp of its source document, so the latest valid document takes precedence
regardless of arrival order, and a batch can be written without reading the target table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cutline.operators.selection import latest_per_key
from cutline.plans.score_sheets import score_histograms
from cutline.sinks.destination import Destination
from cutline.sinks.tables import AppendTable, UpsertTable
from cutline.sources.pages import (
    FETCH_ORDER,
    OK,
    TWO_TRACK,
    rejected_pages,
    scrape_tables,
    typed_score_rows,
)
from cutline.sources.tables import DEFAULT_BATCH_BYTES, stream_table
from cutline.sources.workbooks import (
    UPLOAD_ORDER,
    read_sheets,
    get_workbook_metadata,
    get_rejection_reason,
    extract_upload_rows,
)
from cutline.storage import join_uri
from cutline.streaming.runner import process_available_batches

_CUTOFFS_SCHEMA = (
    "file_name string, row_no int, file_id bigint, area_id bigint, exam_year int, track string, "
    "school_name string, major_name string, cutoff_score int, uploaded_at timestamp"
)
_REJECTED_UPLOADS_SCHEMA = (
    "file_id bigint, file_name string, uploaded_at timestamp, reason string"
)
_HISTOGRAMS_SCHEMA = "url string, track string, bucket int, page_id bigint, candidates bigint, fetched_at timestamp"
_REJECTED_PAGES_SCHEMA = (
    "page_id bigint, url string, fetched_at timestamp, reason string"
)


def _get_latest_documents(
    documents: DataFrame, key_column: str, order_by: Sequence[str]
) -> DataFrame:
    return latest_per_key(
        documents.select(key_column, *order_by), [key_column], order_by
    )


def _with_placeholders(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Add a placeholder row per document so that empty documents still replace older versions."""
    return rows.unionByName(documents, allowMissingColumns=True)


def stream_cutoff_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    to: Destination | None = None,
) -> DataFrame:
    """Upsert the rows of each cutoff workbook's latest valid upload; quarantine invalid uploads."""
    output_dir = (to or Destination(spark)).path("stream_cutoff_workbooks")
    cutoffs = UpsertTable(
        spark,
        join_uri(output_dir, "rows"),
        _CUTOFFS_SCHEMA,
        ["file_name"],
        UPLOAD_ORDER,
    )
    quarantine = AppendTable(
        spark, join_uri(output_dir, "quarantine"), _REJECTED_UPLOADS_SCHEMA
    )

    def process_batch(sheets: DataFrame, batch_id: int) -> None:
        files = get_workbook_metadata(sheets)
        quarantine.append(files.filter("reason IS NOT NULL"), batch_id)
        latest_uploads = _get_latest_documents(
            files.filter("reason IS NULL"), "file_name", UPLOAD_ORDER
        )
        rows = extract_upload_rows(
            sheets.join(latest_uploads, "file_id", "left_semi"), "cutoffs"
        )
        cutoffs.merge(_with_placeholders(rows, latest_uploads), batch_id)

    uploads = stream_table(spark, data_dir, "workbook_files", batch_bytes)
    sheets = read_sheets(uploads.filter(col("file_kind") == "cutoffs"))
    process_available_batches(
        sheets.withColumn("reason", get_rejection_reason("cutoffs")),
        output_dir,
        process_batch,
    )
    return cutoffs.read().filter("row_no IS NOT NULL").drop("uploaded_at")


def stream_score_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    to: Destination | None = None,
) -> DataFrame:
    """Upsert the histograms of each URL's latest accepted page; quarantine rejected pages."""
    output_dir = (to or Destination(spark)).path("stream_score_histograms")
    histograms = UpsertTable(
        spark, join_uri(output_dir, "rows"), _HISTOGRAMS_SCHEMA, ["url"], FETCH_ORDER
    )
    quarantine = AppendTable(
        spark, join_uri(output_dir, "quarantine"), _REJECTED_PAGES_SCHEMA
    )

    def process_batch(tables: DataFrame, batch_id: int) -> None:
        quarantine.append(rejected_pages(tables), batch_id)
        latest_pages = _get_latest_documents(
            tables.filter(col("status") == OK), "url", FETCH_ORDER
        )
        score_rows = typed_score_rows(tables.join(latest_pages, "page_id", "left_semi"))
        bucket_counts = score_histograms(score_rows, latest_pages.columns)
        histograms.merge(_with_placeholders(bucket_counts, latest_pages), batch_id)

    pages = stream_table(spark, data_dir, "score_pages", batch_bytes)
    process_available_batches(
        scrape_tables(pages.filter(col("layout") == TWO_TRACK)),
        output_dir,
        process_batch,
    )
    return histograms.read().filter("bucket IS NOT NULL").drop("fetched_at")
