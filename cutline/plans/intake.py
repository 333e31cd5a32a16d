"""Ingest the workbooks that areas upload to an inbox folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract,
    when,
)

from cutline.functions.tracks import TRACK_SUBJECTS, subject_to_track
from cutline.operators.ordered import with_global_row_number
from cutline.operators.selection import latest_per_key
from cutline.schemas import UPLOAD_HEADERS
from cutline.sinks.archive import Archive, body_digest
from cutline.sinks.destination import Destination
from cutline.sources.documents import UPLOADS
from cutline.sources.inbox import Inbox
from cutline.sources.workbooks import UPLOAD_ORDER
from cutline.storage import materialize

_XLSX_SUFFIX_PATTERN = r"\.(?i:xlsx)\z"
_FILE_NAME_PATTERN = (
    rf"\A([0-9]{{1,18}})/([0-9]{{4}})_({'|'.join(UPLOAD_HEADERS)})"
    rf"(?:_({'|'.join(TRACK_SUBJECTS.values())}))?{_XLSX_SUFFIX_PATTERN}"
)
_REPORT_COLUMNS = [
    "file_name",
    "status",
    "file_id",
    "area_id",
    "exam_year",
    "file_kind",
    "track",
]


def workbook_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str = "inbox",
    to: Destination | None = None,
) -> DataFrame:
    """Ingest new and changed workbooks from an inbox folder into the uploads table.

    Workbooks must be named ``<area>/<year>_plan.xlsx`` or ``<area>/<year>_<kind>_<subject>.xlsx``,
    e.g. ``13/2023_cutoffs_物理.xlsx``. They are appended to ``workbook_files`` at the destination,
    ideally the data directory itself; any other destination is first seeded with a copy of the
    existing uploads. The inbox is not modified. Returns each file's ``status``: ``new`` or
    ``changed`` if ingested, otherwise ``unchanged``, ``empty``, ``misnamed`` or ``not_xlsx``.
    """
    archive = Archive(spark, UPLOADS, data_dir, (to or Destination(spark)).uri)
    files = Inbox(spark, data_dir, inbox).files().withColumnRenamed("path", "file_name")
    classified = materialize(
        _with_status(_with_file_metadata(files), archive.entries())
    )

    should_ingest = col("status").isin("new", "changed")
    last_id = archive.last_id()
    accepted = with_global_row_number(
        classified.filter(should_ingest), ["file_name"], "file_id", after=last_id
    )
    if not accepted.isEmpty():
        archive.add(
            materialize(accepted.join(files.select("file_name", "body"), "file_name"))
        )
    report = accepted.unionByName(
        classified.filter(~should_ingest), allowMissingColumns=True
    )
    return report.select(*_REPORT_COLUMNS)


def _with_file_metadata(files: DataFrame) -> DataFrame:
    """Parse metadata from each file name and compute the ``digest`` of the file body."""
    parts = (
        regexp_extract("file_name", _FILE_NAME_PATTERN, part) for part in (1, 2, 3, 4)
    )
    area, year, kind, subject = parts
    return files.select(
        "file_name",
        area.try_cast("bigint").alias("area_id"),
        year.try_cast("int").alias("exam_year"),
        nullif(kind, lit("")).alias("file_kind"),
        subject_to_track(subject).alias("track"),
        "modified_at",
        body_digest(),
    )


def _with_status(incoming: DataFrame, archived: DataFrame) -> DataFrame:
    """Classify each incoming file against the latest upload with the same file name."""
    latest_uploads = latest_per_key(archived, ["file_name"], UPLOAD_ORDER).selectExpr(
        "file_name", "digest AS last_digest", "uploaded_at AS last_uploaded_at"
    )
    needs_track = col("file_kind") != "plan"
    status = (
        when(~col("file_name").rlike(_XLSX_SUFFIX_PATTERN), "not_xlsx")
        .when(~needs_track.eqNullSafe(isnotnull("track")), "misnamed")
        .when(isnull("digest"), "empty")
        .when(isnull("last_uploaded_at"), "new")
        .when(col("digest") == col("last_digest"), "unchanged")
        .otherwise("changed")
    )
    # A copied file may keep an old modification time, but it must still become the latest upload.
    uploaded_at = greatest("modified_at", "last_uploaded_at")
    joined = incoming.join(latest_uploads, "file_name", "left")
    return joined.withColumns({"status": status, "uploaded_at": uploaded_at})
