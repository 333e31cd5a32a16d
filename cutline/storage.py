"""Helpers for shared storage and for intermediate tables that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A row may hold an entire workbook or report. By default Parquet checks its buffer size only
# every 100 to 10,000 rows, by which time the buffer can reach gigabytes.
_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
}


def join_uri(uri: str, *segments: str) -> str:
    """Append path segments to ``uri``."""
    return "/".join([uri.rstrip("/"), *segments])


def generate_unique_token() -> str:
    """Generate a random token to keep names unique across runs."""
    return uuid.uuid4().hex[:16]


def _get_file_system_and_path(spark: SparkSession, uri: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return ``uri`` qualified with the scheme and authority that Spark would resolve it to."""
    file_system, path = _get_file_system_and_path(spark, uri)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists at ``uri``."""
    file_system, path = _get_file_system_and_path(spark, uri)
    return file_system.exists(path)


def list_names(spark: SparkSession, uri: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, path = _get_file_system_and_path(spark, uri)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def touch(spark: SparkSession, uri: str) -> None:
    """Create an empty file. It has no content, so readers never see a partial write."""
    file_system, path = _get_file_system_and_path(spark, uri)
    file_system.create(path, False).close()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master != "local" and not context.master.startswith("local["):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cutline-"))
    return context.getCheckpointDir()


def generate_temp_uri(spark: SparkSession, label: str) -> str:
    """Generate a unique URI under the checkpoint directory without creating it."""
    return join_uri(
        get_checkpoint_dir(spark), f"cutline-{label}-{generate_unique_token()}"
    )


def create_session_dir(spark: SparkSession, label: str) -> str:
    """Create a directory under the checkpoint directory that is deleted on application exit."""
    session_dir = generate_temp_uri(spark, label)
    file_system, path = _get_file_system_and_path(spark, session_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return session_dir


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory URI for intermediate tables, deleted when the context exits."""
    scratch_dir = generate_temp_uri(spark, "scratch")
    file_system, path = _get_file_system_and_path(spark, scratch_dir)
    try:
        yield scratch_dir
    finally:
        file_system.delete(path, True)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike ``createDataFrame([])``, this starts no Python worker."""
    return spark.range(0).select().to(schema)


def write_table(
    df: DataFrame, uri: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a DataFrame that reads it back."""
    df.write.options(**_PARQUET_OPTIONS, **options).partitionBy(*partition_by).parquet(
        uri
    )
    table = df.sparkSession.read.schema(df.schema).parquet(uri)
    return table.select(*df.columns) if partition_by else table


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and write it to the checkpoint directory, truncating its lineage.

    Unlike a cache, the table survives executor loss, and Spark knows its actual size when it
    plans downstream joins. It is deleted on application exit.
    """
    return write_table(
        df, join_uri(create_session_dir(df.sparkSession, "scratch"), "rows")
    )


def make_iteration_materializer(
    spark: SparkSession,
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` variant for loops that deletes the previous iteration's table."""
    session_dir = create_session_dir(spark, "passes")
    table_uris: list[str] = []

    def materialize_iteration(df: DataFrame) -> DataFrame:
        table_uris.append(join_uri(session_dir, generate_unique_token()))
        table = write_table(df, table_uris[-1])
        if len(table_uris) > 1:
            file_system, path = _get_file_system_and_path(spark, table_uris.pop(0))
            file_system.delete(path, True)
        return table

    return materialize_iteration
