"""Batch and streaming readers for the Parquet tables in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cutline.schemas import TABLES
from cutline.storage import join_uri, create_empty_dataframe, exists

DEFAULT_BATCH_BYTES = 1 << 30

# By default Spark silently skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source_name: str
) -> DataFrame:
    """Return ``df`` if it has the required columns; otherwise fail fast, listing all missing."""
    actual_columns = set(df.columns)
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise ValueError(f"{source_name} lacks required columns: {', '.join(missing)}")
    return df


def get_table_uri(data_dir: str, name: str) -> str:
    """Return the URI of ``<name>.parquet``, which may be a single file or a directory."""
    return join_uri(data_dir, f"{name}.parquet")


def get_appended_rows_uri(data_dir: str, name: str) -> str:
    """Return the separate URI for appends to a document table, as it may be a single file."""
    return get_table_uri(data_dir, f"{name}.added")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate that it has its declared columns."""
    table = spark.read.parquet(get_table_uri(data_dir, name))
    return require_columns(table, TABLES[name].fieldNames(), name)


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but return an empty DataFrame if the table does not exist yet."""
    if exists(spark, get_table_uri(data_dir, name)):
        return read_table(spark, data_dir, name)
    return create_empty_dataframe(spark, TABLES[name])


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream a table's files in micro-batches with a soft size limit of ``batch_bytes``."""
    reader = spark.readStream.schema(TABLES[name])
    reader = reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE)
    # A glob lets the path match a single file, which the file source would otherwise reject.
    return reader.parquet(join_uri(data_dir, f"{{{name},{name}.added}}.parquet"))
