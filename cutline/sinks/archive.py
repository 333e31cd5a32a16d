"""Append documents to a table of pages or uploads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2

from cutline.schemas import TABLES
from cutline.sources.documents import DocumentTable
from cutline.sources.tables import get_appended_rows_uri, get_table_uri
from cutline.storage import create_empty_dataframe, exists, materialize, qualify_uri


def body_digest() -> Column:
    """Return the SHA-256 digest of ``body``, used to detect duplicate content."""
    return sha2("body", 256).alias("digest")


class Archive:
    """A document table at a destination, with a sidecar table of body digests.

    If the destination differs from the data directory, missing documents are copied from there on
    initialization, so jobs can read existing and new documents from one location. Each stored body
    is read only once, to compute its digest.
    """

    def __init__(
        self, spark: SparkSession, table: DocumentTable, data_dir: str, uri: str
    ):
        self._spark = spark
        self._table = table
        self._uri = uri
        self._digests_uri = get_table_uri(uri, f"{table.name}.digests")
        if not exists(spark, self._digests_uri):
            self.add(create_empty_dataframe(spark, TABLES[table.name]))
        if qualify_uri(spark, data_dir) != qualify_uri(spark, uri) and table.is_in(
            spark, data_dir
        ):
            self._adopt(data_dir)
        unhashed_df = self._catalogue().join(
            self._digests(), table.id_column, "left_anti"
        )
        if not unhashed_df.isEmpty():
            self._add_digests(table.with_bodies(unhashed_df, uri))

    def entries(self) -> DataFrame:
        """Return the catalogue joined with each document's ``digest``."""
        return self._catalogue().join(self._digests(), self._table.id_column)

    def last_id(self) -> int:
        """Return the highest document ID, or 0 if the archive is empty."""
        return self._catalogue().agg(F.max(self._table.id_column)).first()[0] or 0

    def add(self, documents: DataFrame) -> None:
        """Append complete documents, whose IDs must be unused. The input is evaluated twice."""
        df = documents.to(TABLES[self._table.name])
        df.write.mode("append").parquet(
            get_appended_rows_uri(self._uri, self._table.name)
        )
        self._add_digests(df)

    def _adopt(self, data_dir: str) -> None:
        table = self._table
        existing_df = self._catalogue()
        missing_df = materialize(
            table.catalogue(self._spark, data_dir).subtract(existing_df)
        )
        if not missing_df.join(existing_df, table.id_column, "left_semi").isEmpty():
            raise ValueError(
                f"{data_dir} and {self._uri} use one {table.id_column} differently"
            )
        if not missing_df.isEmpty():
            self.add(table.with_bodies(missing_df, data_dir))

    def _catalogue(self) -> DataFrame:
        return self._table.catalogue(self._spark, self._uri)

    def _digests(self) -> DataFrame:
        schema = f"{self._table.id_column} bigint, digest string"
        return self._spark.read.schema(schema).parquet(self._digests_uri)

    def _add_digests(self, documents: DataFrame) -> None:
        digests = documents.select(self._table.id_column, body_digest())
        digests.write.mode("append").parquet(self._digests_uri)
