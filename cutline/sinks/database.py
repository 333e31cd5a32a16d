"""Replace SQL tables in the Spark catalog or a JDBC database.

New data is fully staged before it is swapped in, so an interrupted job never leaves a partially
loaded table. The old table is dropped only after its replacement is in place.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from cutline.sinks.versions import VersionLog
from cutline.storage import join_uri, qualify_uri, generate_unique_token

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
_JDBC_DEFAULTS = {"numPartitions": "8", "batchsize": "10000"}

# Spark quotes table names, but these databases resolve unquoted identifiers as upper case.
_UPPER_CASE_URL_PREFIXES = ("jdbc:db2:", "jdbc:derby:", "jdbc:h2:", "jdbc:oracle:")


class Database(ABC):
    """Interface for reading and replacing SQL tables."""

    @abstractmethod
    def replacing(self, table: str, df: DataFrame) -> AbstractContextManager[None]:
        """Stage ``df`` on entry, and replace ``table`` with it if the block succeeds."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read ``table`` as a DataFrame."""

    def replace(self, table: str, df: DataFrame) -> None:
        """Create or replace ``table`` with the contents of ``df``."""
        with self.replacing(table, df):
            pass


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name


@contextmanager
def _table_backup(spark: SparkSession, prefix: str, table: str) -> Iterator[None]:
    """Rename an existing table to a backup; restore it on failure and drop it on success."""
    if not spark.catalog.tableExists(f"{prefix}.{table}"):
        yield
        return
    # A numeric suffix is unaffected by the database's identifier case folding.
    backup_table = f"{table}_{int(generate_unique_token(), 16)}"
    spark.sql(f"ALTER TABLE {prefix}.{table} RENAME TO {backup_table}")
    try:
        yield
    except BaseException:
        spark.sql(f"ALTER TABLE {prefix}.{backup_table} RENAME TO {table}")
        raise
    spark.sql(f"DROP TABLE {prefix}.{backup_table}")


class CatalogDatabase(Database):
    """A database in the session catalog, with tables stored as Parquet under ``uri``."""

    def __init__(self, spark: SparkSession, name: str, uri: str):
        self._spark = spark
        self._name = _validate_identifier(name)
        self._uri = uri

    @contextmanager
    def replacing(self, table: str, df: DataFrame) -> Iterator[None]:
        spark = self._spark
        full_name = self._full_name(table)
        location = qualify_uri(spark, self._uri)
        version_log = VersionLog(spark, join_uri(location, table))
        with version_log.writing(version_log.next_number(), is_full=True) as folder:
            df.write.parquet(folder)
            yield
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._name} LOCATION :at",
                {"at": location},
            )
            if (
                spark.catalog.tableExists(full_name)
                and self.read(table).dtypes == df.dtypes
            ):
                spark.sql(f"ALTER TABLE {full_name} SET LOCATION :at", {"at": folder})
            else:
                with _table_backup(spark, self._name, table):
                    spark.catalog.createTable(full_name, folder, "parquet", df.schema)

    def read(self, table: str) -> DataFrame:
        return self._spark.table(self._full_name(table))

    def _full_name(self, table: str) -> str:
        return f"{self._name}.{_validate_identifier(table)}"


class JdbcDatabase(Database):
    """A database accessed over JDBC. ``options`` are Spark's JDBC options, such as ``user``."""

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._fold = str.upper if url.startswith(_UPPER_CASE_URL_PREFIXES) else str
        self._catalog = f"cutline_jdbc_{generate_unique_token()}"
        spark.conf.set(f"spark.sql.catalog.{self._catalog}", _JDBC_CATALOG)
        for option, value in {**_JDBC_DEFAULTS, **(options or {}), "url": url}.items():
            spark.conf.set(f"spark.sql.catalog.{self._catalog}.{option}", value)

    @contextmanager
    def replacing(self, table: str, df: DataFrame) -> Iterator[None]:
        spark = self._spark
        staging_table = self._full_name(f"{table}_{generate_unique_token()}")
        try:
            df.writeTo(staging_table).create()
            # Verify the row count: a task lost after committing is retried and inserts duplicates.
            loaded = spark.table(staging_table).count()
            expected = df.count()
            if loaded != expected:
                raise RuntimeError(
                    f"{table}: loaded {loaded} rows instead of {expected}"
                )
            yield
            with _table_backup(spark, self._catalog, self._fold(table)):
                spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self._fold(table)}")
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {staging_table}")

    def read(self, table: str) -> DataFrame:
        return self._spark.table(self._full_name(table))

    def _full_name(self, table: str) -> str:
        return f"{self._catalog}.{self._fold(_validate_identifier(table))}"
