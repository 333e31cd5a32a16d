"""Parquet tables that support incremental appends and upserts.

Each batch is committed under its batch number, and numbers that are already committed are skipped.
Replaying a batch after a failure is therefore idempotent.
"""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from cutline.sinks.versions import Version, VersionLog
from cutline.sizing import get_task_count
from cutline.storage import join_uri, create_empty_dataframe, list_names, touch

DEFAULT_COMPACT_EVERY = 16

_MIN_BUCKETS = 16

# The folders to read for each version, oldest version first.
_Layers = list[list[str]]


class _BatchedTable:
    """A versioned table that is compacted into one version every ``compact_every`` batches.

    With ``bucket_by``, each version is partitioned into hash buckets on those columns, so key
    lookups scan only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: str,
        compact_every: int | None = None,
        bucket_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._versions = VersionLog(spark, uri)
        self._schema = StructType.fromDDL(schema)
        self._compact_every = compact_every
        self._bucket_by = list(bucket_by)

    def next_batch_no(self) -> int:
        """Return the lowest batch number that would not be skipped, or 0 for a new table."""
        return self._versions.next_number()

    def read(self, touching: DataFrame | None = None) -> DataFrame:
        """Read all current rows, or only those matching ``touching`` on the bucket columns."""
        versions = self._versions.live()
        if touching is None:
            return self._resolve([[version.folder] for version in versions])
        keys_df = touching.select(self._bucket_by).distinct()
        buckets = {
            f"bucket={n}"
            for (n,) in keys_df.select(self._bucket()).distinct().collect()
        }
        return self._resolve(
            [self._folders(version, buckets) for version in versions], keys_df
        )

    def _store(self, df: DataFrame, batch_no: int) -> None:
        if batch_no < self.next_batch_no():
            return
        df = df.to(self._schema)
        versions = self._versions.live() if self._compact_every else []
        should_compact = bool(versions) and len(versions) >= self._compact_every
        if should_compact:
            df = self._resolve([[version.folder] for version in versions], newest=df)
        with self._versions.writing(batch_no, is_full=should_compact) as folder:
            if self._bucket_by:
                bucketed_df = df.withColumn("bucket", self._bucket()).hint(
                    "rebalance", "bucket"
                )
                bucketed_df.write.partitionBy("bucket").parquet(folder)
            else:
                df.write.parquet(folder)

    def _resolve(
        self,
        layers: _Layers,
        keys_df: DataFrame | None = None,
        newest: DataFrame | None = None,
    ) -> DataFrame:
        """Read all layers, optionally filtering by ``keys_df`` and then appending ``newest``."""
        df = self._read([folder for folders in layers for folder in folders], keys_df)
        return df if newest is None else df.union(newest)

    def _read(self, folders: list[str], keys_df: DataFrame | None) -> DataFrame:
        if not folders:
            return create_empty_dataframe(self._spark, self._schema)
        df = self._spark.read.schema(self._schema).parquet(
            *folders, recursiveFileLookup=True
        )
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi")
        return df.select(self._schema.names)

    def _folders(self, version: Version, buckets: set[str]) -> list[str]:
        names = list_names(self._spark, version.folder)
        return [join_uri(version.folder, name) for name in names if name in buckets]

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self._bucket_by), lit(self._n_buckets))

    @cached_property
    def _n_buckets(self) -> int:
        """The bucket count, set from cluster parallelism at creation and stored with the table."""
        folder = join_uri(self._versions.uri, "_buckets")
        if not list_names(self._spark, folder):
            touch(
                self._spark,
                join_uri(folder, str(max(get_task_count(self._spark), _MIN_BUCKETS))),
            )
        return int(list_names(self._spark, folder)[0])


class AppendTable(_BatchedTable):
    """An append-only table."""

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Append a batch, unless it is already committed."""
        self._store(df, batch_no)


class UpsertTable(_BatchedTable):
    """A merge-on-read table where a batch's rows replace all earlier rows with the same key.

    If ``recency`` columns are given, the rows with the highest values are kept regardless of
    arrival order; a batch must contain a single recency value per key. A merge writes only its own
    rows, and superseded rows are dropped on read. To delete a key, merge a tombstone row and filter
    out tombstones after reading. The ``bucket_by`` columns must be a subset of the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: str,
        keys: Sequence[str],
        recency: Sequence[str] = (),
        compact_every: int = DEFAULT_COMPACT_EVERY,
        bucket_by: Sequence[str] = (),
    ):
        super().__init__(spark, uri, schema, compact_every, bucket_by)
        self._keys = list(keys)
        self._recency = list(recency)

    def merge(self, df: DataFrame, batch_no: int) -> None:
        """Upsert a batch, unless it is already committed. Keys must not be null."""
        self._store(df, batch_no)

    def _resolve(
        self,
        layers: _Layers,
        keys_df: DataFrame | None = None,
        newest: DataFrame | None = None,
    ) -> DataFrame:
        """Drop superseded rows. Only keys changed since the first layer are aggregated."""
        layer_dfs = [self._read(folders, keys_df) for folders in layers if folders]
        layer_dfs += [] if newest is None else [newest]
        if len(layer_dfs) < 2:
            return layer_dfs[0] if layer_dfs else self._read([], None)
        base, *deltas = [
            layer_df.withColumn(
                "_stamp", struct(*self._recency, lit(index).alias("_layer"))
            )
            for index, layer_df in enumerate(layer_dfs)
        ]
        changes = reduce(DataFrame.union, deltas)
        candidates = changes
        if self._recency:
            candidates = base.join(changes, self._keys, "left_semi").unionByName(
                changes
            )
        latest_by_key = candidates.groupBy(*self._keys).agg(
            F.max("_stamp").alias("_newest")
        )
        df = base.union(changes).join(latest_by_key, self._keys, "left")
        is_current = col("_newest").isNull() | (col("_stamp") == col("_newest"))
        return df.filter(is_current).select(self._schema.names)
