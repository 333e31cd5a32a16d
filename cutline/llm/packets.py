"""Shuffling many small records of one width as few rows.

Spark's cost lies in rows far more than in bytes. So the records with one ``address`` travel as one
``packet``. An address is either a shard, in which records meet, or a block of lines, to which
replies return. A line's ``node`` is the id of its block followed by its index there.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cutline.llm import corpus
from cutline.llm.arrays import to_binary_array, get_string_buffers, run_starts

PACKET_SCHEMA = "address bigint, packet binary"
INDEX_BITS = 24
INDEX_MASK = (1 << INDEX_BITS) - 1


def shard_count(df: DataFrame, n_records: int, per_shard: int) -> int:
    """Enough shards to bound their size and to give every core one."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, -(-n_records // per_shard)
    )


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """A shard is a range of unsigned hashes, so sorted hashes are sorted by shard as well."""
    return ((hashes >> 32) * n_shards >> 32).view(np.int64)


def pack_records(addresses: np.ndarray, records: np.ndarray) -> corpus.Columns:
    """A packet for each run of records with one address."""
    starts = np.flatnonzero(run_starts(addresses))
    width = records[:1].size
    return addresses[starts], to_binary_array(
        records, np.append(starts, len(records)) * width
    )


def pack_replies(records: np.ndarray) -> corpus.Columns:
    """Packets that take each record to the block of the node in its first column."""
    records = records.take(np.argsort(records[:, 0]), axis=0)
    return pack_records(records[:, 0] >> INDEX_BITS, records)


def rows_to_replies(rows: DataFrame) -> DataFrame:
    """``replies`` for a table of bigint columns."""

    def pack(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for batch in batches:
            yield pack_replies(
                np.column_stack([column.to_numpy() for column in batch.columns])
            )

    return corpus.map_batches(rows, pack, PACKET_SCHEMA)


def unpack_records(
    packets: pa.Array | pa.ChunkedArray, *width: int, kind: type = np.int64
) -> np.ndarray:
    """The values in all the packets; given a ``width``, with a row for each record."""
    whole = (
        packets.combine_chunks() if isinstance(packets, pa.ChunkedArray) else packets
    )
    return np.require(
        get_string_buffers(whole)[0].view(kind), requirements="A"
    ).reshape(-1, *width)


def map_shards(
    packets: DataFrame,
    work: Callable[[pa.Table], corpus.Columns],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Apply ``work`` to the packets of each address."""
    as_table = _make_table_builder(schema)

    def in_task(shard: pa.Table) -> pa.Table:
        corpus.freeze_imports()
        return as_table(work(shard))

    in_task.__name__ = work.__name__
    return packets.groupBy("address").applyInArrow(in_task, schema)


def map_blocks_with_packets(
    blocks: DataFrame,
    packets: DataFrame,
    work: Callable[[pa.Table, np.ndarray], corpus.Columns],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Apply ``work`` to the row of each ``block`` and all the values that were sent to it."""
    as_table = _make_table_builder(schema)

    def in_task(block: pa.Table, sent: pa.Table) -> pa.Table:
        corpus.freeze_imports()
        return as_table(work(block, unpack_records(sent["packet"])))

    in_task.__name__ = work.__name__
    return (
        blocks.groupBy("block")
        .cogroup(packets.groupBy("address"))
        .applyInArrow(in_task, schema)
    )


def _make_table_builder(schema: str) -> Callable[[corpus.Columns], pa.Table]:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(list(columns), fields.names).cast(fields)
