"""How the operators read documents, run Arrow code on them and keep intermediate tables."""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    coalesce,
    col,
    expr,
    from_json,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cutline.llm.arrays import lengths_to_offsets, iter_row_slices
from cutline.sizing import get_input_bytes
from cutline.sources.tables import require_columns
from cutline.storage import (
    join_uri,
    materialize,
    scratch_folder,
    generate_unique_token,
    write_table,
)

# The type of the column ``doc``, by which results find their document again. Unlike a bare id, it
# joins when the id is null and tells apart different texts under one id.
DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# The working arrays of a task are some tens of times the size of the text that it takes at once.
SLICE_BYTES = 2 << 20

_BYTES_PER_SMALL_TASK = 1 << 20
_WELL_SPLIT_BYTES_PER_CORE = 4 << 20
_BLOOM_BITS_PER_ROW = 8
_MOST_FILTER_WORDS = 1 << 19
_MAX_GC_TRACKED_OBJECTS = 50_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCRATCH_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}

Batches = Iterable[pa.RecordBatch]
Columns = Sequence
BatchTransform = Callable[[Batches], Iterable[Columns]]
Materializer = Callable[[DataFrame], DataFrame]


def doc_id() -> Column:
    """A document's id."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """A document's text, which is empty if it is null."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc() -> Column:
    """A document's key, of the type ``DOC``."""
    return struct(doc_id(), xxhash64(text()).alias("text_hash")).alias("doc")


def doc_sort_key(*further: str) -> Column:
    """A value that sorts by ``doc``, with null ids last, and then by the ``further`` columns."""
    return struct(isnull("doc.doc_id").alias("lacks_id"), "doc", *further)


def select_texts(docs: DataFrame, *columns: Column) -> DataFrame:
    """The given columns and ``text``. A table too small to give every core a split is dealt out."""
    texts = require_columns(docs, ["doc_id", "text"], "documents").select(
        *columns, text()
    )
    size = get_input_bytes(docs)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    tasks = min(cores, size // _BYTES_PER_SMALL_TASK)
    is_poorly_split = tasks > 1 and size < cores * _WELL_SPLIT_BYTES_PER_CORE
    return texts.repartition(tasks) if is_poorly_split else texts


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """``doc``, and the whole ``row`` as a struct, in which no column's name can clash."""
    return docs.select(doc(), struct("*").alias("row"))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """One of the rows that are equal in id and text. If no id repeats, only the ids are read."""
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    return to_keyed_rows(docs).dropDuplicates(["doc"]).select("row.*")


def exclude_documents(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The rows whose key is not in the column ``doc`` of ``unwanted``."""
    return (
        to_keyed_rows(docs)
        .join(unwanted.select("doc"), "doc", "left_anti")
        .select("row.*")
    )


def bloom_prefilter(texts: DataFrame, stored: DataFrame) -> DataFrame:
    """All rows whose ``doc`` is in ``stored`` and a few others, to spare a join their shuffle.

    The Bloom filter that is broadcast has a bounded size. Beyond it, more of the others pass.
    """
    n_words = min(stored.count() * _BLOOM_BITS_PER_ROW // 64 + 1, _MOST_FILTER_WORDS)
    word = expr(f"pmod(shiftright(xxhash64(doc), 6), {n_words})")
    bit = expr("shiftleft(1L, int(xxhash64(doc) & 63))")
    words = stored.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    is_set = (word == col("_word")) & (bit.bitwiseAND(col("_bits")) != 0)
    return texts.join(F.broadcast(words), is_set, "left_semi")


def split_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in batches with at most ``max_bytes`` of ``text``, or with one longer text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        for rows in iter_row_slices(lengths_to_offsets(sizes), max_bytes):
            yield batch[rows]


def coalesce_batches(batches: Batches, min_rows: int) -> Iterator[pa.RecordBatch]:
    """The rows in batches of which all but the last have at least ``min_rows``."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= min_rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def map_batches(df: DataFrame, work: BatchTransform, schema: str) -> DataFrame:
    """``mapInArrow`` for work that gives its columns as Arrow arrays, numpy arrays or lists."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def typed(values, kind: pa.DataType) -> pa.Array:
        return (
            values.cast(kind)
            if isinstance(values, pa.Array)
            else pa.array(values, kind)
        )

    def in_task(batches: Batches) -> Batches:
        freeze_imports()
        for columns in work(batches):
            yield pa.record_batch(
                list(map(typed, columns, fields.types)), schema=fields
            )

    in_task.__name__ = work.__name__
    return df.mapInArrow(in_task, schema)


def freeze_imports() -> None:
    """Hide a worker's loaded modules from Python's garbage collector.

    Spark collects after every task, and walking through them takes longer than a short task does.
    """
    if len(gc.get_objects()) > _MAX_GC_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()


def map_text(
    work: Callable[[pa.Array], np.ndarray], data_type: str, max_bytes: int
) -> Column:
    """A value for each row's ``text``, from work that takes at most ``max_bytes`` at a time."""

    @arrow_udf(data_type)
    def in_slices(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], max_bytes)
        return pa.array(np.concatenate([work(batch["text"]) for batch in batches]))

    return in_slices(text())


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size along with its classes, which executors may not have."""

    class WithClasses:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(WithClasses())


@contextmanager
def scratch_tables(spark: SparkSession, **options: str) -> Iterator[Materializer]:
    """Give a function that stores a table in the shared folder until the block ends.

    Stored tables survive the loss of executors, so the shuffle files behind them are freed at once.
    """

    def keep(df: DataFrame) -> DataFrame:
        with _shuffle_cleanup_enabled(spark):
            return write_table(
                df,
                join_uri(folder, generate_unique_token()),
                **_SCRATCH_OPTIONS,
                **options,
            )

    with scratch_folder(spark) as folder:
        yield keep


def keep_result(df: DataFrame) -> DataFrame:
    """Store a table that a returned DataFrame reads, until the application ends."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)


def sum_over_preceding_tasks(stored: DataFrame, amount: Column) -> Column:
    """For a row of ``stored``, the sum of ``amount`` over the rows with a lower ``task``.

    One number per task is collected.
    """
    totals = dict(stored.groupBy("task").agg(F.sum(amount)).collect())
    starts = lengths_to_offsets(
        [totals.get(task, 0) for task in range(max(totals, default=0))]
    )
    return from_json(lit(str(starts.tolist())), "array<bigint>")[col("task")]
