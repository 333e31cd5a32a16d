"""Read the catalogue and bodies of stored pages and workbooks, and decode them on executors.

A document table has one of two layouts. With *inline* bodies, the Parquet table has a ``body``
column. With *external* bodies, it is only a metadata catalogue, and the bodies are raw files at
``<table>/<kind column>=<kind>/<id>.<suffix>`` next to it. Documents ingested by Cutline are stored
inline in the ``<table>.added.parquet`` directory, which is read along with the table. Jobs select
documents from the catalogue before loading the bodies, so selection never shuffles bodies.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cutline.schemas import TABLES
from cutline.sizing import is_small, repartition_if_small
from cutline.sources.tables import get_appended_rows_uri, require_columns, get_table_uri
from cutline.storage import join_uri, exists, materialize

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


@dataclass(frozen=True)
class DocumentTable:
    """A table of documents, each with an id, a kind and a ``body``."""

    name: str
    id_column: str
    kind_column: str
    suffix: str

    def is_in(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether this table or its appended rows exist in ``data_dir``."""
        return any(exists(spark, uri) for uri in self._uris(data_dir))

    def catalogue(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the document metadata, without the ``body`` column."""
        return reduce(
            DataFrame.union,
            (part.drop("body") for part in self._parts(spark, data_dir)),
        )

    def with_bodies(self, metadata: DataFrame, data_dir: str, *kinds: str) -> DataFrame:
        """Join ``body`` onto catalogue rows; null where the file is missing or empty.

        If the rows are known to be of certain ``kinds``, pass them to skip reading other bodies.
        """
        bodies = self._of_kinds(self._bodies(metadata.sparkSession, data_dir), kinds)
        bodies = bodies.drop(self.kind_column)
        if is_small(bodies):
            return metadata.join(bodies, self.id_column, "left")
        # A left join would shuffle every body. An inner join lets Spark broadcast the catalogue
        # rows instead, if they are small enough.
        metadata = materialize(metadata)
        unmatched = metadata.join(bodies, self.id_column, "left_anti")
        return metadata.join(bodies, self.id_column).unionByName(
            unmatched, allowMissingColumns=True
        )

    def read(self, spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
        """Read documents with their bodies, optionally filtered to the given ``kinds``."""
        parts = [self._of_kinds(part, kinds) for part in self._parts(spark, data_dir)]
        parts_with_bodies = [
            part if "body" in part.columns else self.with_bodies(part, data_dir, *kinds)
            for part in parts
        ]
        return reduce(DataFrame.unionByName, parts_with_bodies)

    def _uris(self, data_dir: str) -> list[str]:
        return [
            get_table_uri(data_dir, self.name),
            get_appended_rows_uri(data_dir, self.name),
        ]

    def _parts(self, spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
        uris, (*metadata_columns, body_column) = (
            self._uris(data_dir),
            TABLES[self.name].fieldNames(),
        )
        for uri in [uri for uri in uris if exists(spark, uri)] or uris[:1]:
            part = require_columns(spark.read.parquet(uri), metadata_columns, self.name)
            yield (
                part.select(*metadata_columns, body_column)
                if body_column in part.columns
                else part.select(metadata_columns)
            )

    def _of_kinds(self, documents: DataFrame, kinds: Sequence[str]) -> DataFrame:
        return (
            documents.where(col(self.kind_column).isin(*kinds)) if kinds else documents
        )

    def _bodies(self, spark: SparkSession, data_dir: str) -> DataFrame:
        columns = [self.id_column, self.kind_column, "body"]
        bodies = [
            (
                part.select(columns)
                if "body" in part.columns
                else self._raw_files(spark, data_dir)
            )
            for part in self._parts(spark, data_dir)
        ]
        return reduce(DataFrame.union, bodies)

    def _raw_files(self, spark: SparkSession, data_dir: str) -> DataFrame:
        bodies_dir = join_uri(data_dir, self.name)
        if not exists(spark, bodies_dir):
            raise FileNotFoundError(
                f"{self.name} has neither a body column nor a folder {bodies_dir}"
            )
        reader = spark.read.format("binaryFile").option(
            "pathGlobFilter", f"*.{self.suffix}"
        )
        files = reader.schema(f"{_FILE_SCHEMA}, {self.kind_column} string").load(
            bodies_dir
        )
        file_id = regexp_extract("path", r"/(-?[0-9]+)\.\w+\z", 1).try_cast("bigint")
        return files.select(
            file_id.alias(self.id_column),
            self.kind_column,
            col("content").alias("body"),
        )


PAGES = DocumentTable("score_pages", "page_id", "layout", "html")
UPLOADS = DocumentTable("workbook_files", "file_id", "file_kind", "xlsx")


def decode_bodies(
    documents: DataFrame,
    decode: Callable[[bytes | None], Iterable[pa.RecordBatch]],
    decoded_schema: pa.Schema,
) -> DataFrame:
    """Replace ``body`` with the columns of ``decoded_schema``.

    ``decode`` returns single-row batches, each of which becomes an output row. Decoding costs far
    more than shuffling the bytes, so small inputs are repartitioned evenly first.
    """
    metadata_columns = [name for name in documents.columns if name != "body"]
    schema = StructType(
        [
            *(documents.schema[name] for name in metadata_columns),
            *from_arrow_schema(decoded_schema),
        ]
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.select(metadata_columns)
            for index, body in enumerate(batch["body"]):
                for decoded in decode(body.as_py()):
                    columns = metadata.slice(index, 1).columns + decoded.columns
                    yield pa.record_batch(
                        columns, names=metadata_columns + decoded_schema.names
                    )

    return repartition_if_small(documents, *metadata_columns).mapInArrow(
        decode_batches, schema
    )
