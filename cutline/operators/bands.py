"""Range joins between rank bands and ranked programmes.

A *band* row has inclusive bounds ``rank_lo`` and ``rank_hi``. Spark has no range join optimisation:
joining on area and track alone would compare every request with every programme in its market.
``band_join`` uses an equi-join on rank bins instead, and ``band_join_in_blocks`` also co-locates
each band's matches in one partition. ``with_cumulative_totals`` and ``with_neighbours`` compute
aggregates and neighbouring rows without producing the full join.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log1p,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cutline.concurrency import run_concurrently
from cutline.operators.ordered import (
    Order,
    sum_before,
    with_row_number,
    with_running_aggregates,
)
from cutline.operators.skew import (
    HotKeys,
    find_hot_keys,
    lookup_join,
    fan_out_join,
    materialise_for_reuse,
    fits_broadcast_by_file_size,
)
from cutline.schemas import MARKET_KEYS
from cutline.sizing import (
    DEFAULT_HOT_KEY_ROWS,
    get_expensive_task_count,
    get_hot_key_threshold,
    is_small,
    repartition_for_compute,
    repartition_if_small,
)
from cutline.storage import materialize

BIN = "_bin"
BLOCK = "_band_block"

# Bins start 512 ranks wide and widen by 1/64 of the rank. A typical band covers two or three bins,
# and no band, however wide, covers more than 2,130.
_BIN_SCALE = 32_768
_BINS_PER_LOG_UNIT = 64

# Up to this market size, scanning every programme is cheaper than shuffling the matches.
_MAX_UNSPLIT_MARKET_SIZE = 4096
# Number of matches that one task can sort in memory.
_MATCHES_PER_TASK = 400_000
_DEFAULT_MATCHES_PER_BAND = 20
_BAND_SAMPLE_SIZE = 1000

_BEFORE, _PROGRAMMES, _AFTER = 0, 1, 2


def has_band() -> Column:
    """Return whether ``rank_lo <= rank_hi``, or null if either bound is null."""
    return col("rank_lo") <= col("rank_hi")


def in_band(rank_col: str) -> Column:
    """Return whether ``rank_col`` falls within the row's band."""
    return col(rank_col).between(col("rank_lo"), col("rank_hi"))


def _rank_to_bin(rank_col: str) -> Column:
    return floor(
        log1p(greatest(col(rank_col), lit(0)) / _BIN_SCALE) * _BINS_PER_LOG_UNIT
    )


def bin_bands(bands: DataFrame) -> DataFrame:
    """Explode each valid band into one row per bin that it overlaps."""
    bins = sequence(_rank_to_bin("rank_lo"), _rank_to_bin("rank_hi"))
    return bands.filter(has_band()).withColumn(BIN, explode(bins))


def bin_ranks(programmes: DataFrame, rank_col: str) -> DataFrame:
    """Drop programmes with a null rank and add the rank bin."""
    return programmes.filter(col(rank_col).isNotNull()).withColumn(
        BIN, _rank_to_bin(rank_col)
    )


def band_join(
    bands: DataFrame,
    band_id: str,
    programmes: DataFrame,
    keys: Sequence[str] = MARKET_KEYS,
    rank_col: str = "pool_rank",
) -> DataFrame:
    """Join bands to the programmes with equal ``keys`` and a ``rank_col`` inside the band.

    Each programme falls in exactly one bin, so the join produces no duplicates.
    """
    candidates = fan_out_join(
        bin_bands(bands), bin_ranks(programmes, rank_col), [*keys, BIN], band_id
    )
    return candidates.filter(in_band(rank_col)).drop(BIN)


def band_join_in_blocks(
    bands: DataFrame,
    band_id: str,
    programmes: DataFrame,
    keys: Sequence[str] = MARKET_KEYS,
    rank_col: str = "pool_rank",
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join like ``band_join``, keeping each band's matches in one partition.

    Nearby bands form a ``BLOCK``, and programmes are replicated to the blocks that span them.
    Grouping the matches by ``band_id`` and ``BLOCK`` then needs no shuffle, so only the inputs are
    shuffled, regardless of the number of matches. Both inputs are read more than once.
    """
    binned = bin_ranks(programmes, rank_col)
    n_bands = 0 if is_small(bands) else bands.count()
    matches_per_band = _estimate_matches_per_band(
        bands, band_id, n_bands, programmes, keys, rank_col
    )
    n_tasks = max(
        get_expensive_task_count(bands), n_bands * matches_per_band // _MATCHES_PER_TASK
    )
    if how == "inner" and fits_broadcast_by_file_size(binned):
        binned_bands = bin_bands(
            repartition_for_compute(bands, band_id, min_tasks=n_tasks)
        )
        matches = binned_bands.join(broadcast(binned), [*keys, BIN]).filter(
            in_band(rank_col)
        )
        return matches.drop(BIN).withColumn(BLOCK, lit(0))
    bands, programmes = _with_blocks(
        bands, programmes.dropna(subset=[*keys, rank_col]), keys, rank_col
    )
    # Weight rows so that, at the default threshold, a block is hot once its matches exceed
    # the per-task limit.
    weight = matches_per_band * DEFAULT_HOT_KEY_ROWS // _MATCHES_PER_TASK
    if n_bands and (hot := find_hot_keys(bands, [BLOCK], weight=str(weight))):
        bands = _salt_hot_blocks(bands, hot, xxhash64(band_id))
        programmes = _salt_hot_blocks(
            programmes, hot, explode(sequence(lit(1), "_left_parts"))
        )
    candidates = programmes.drop(*keys).withColumnRenamed(BLOCK, "_offered_to")
    matches = bands.repartition(n_tasks, BLOCK).join(
        candidates.repartition(n_tasks, "_offered_to").hint("merge"),
        (col(BLOCK) == col("_offered_to")) & in_band(rank_col),
        how,
    )
    return matches.drop("_offered_to")


def _estimate_matches_per_band(
    bands: DataFrame,
    band_id: str,
    n_bands: int,
    pool: DataFrame,
    keys: Sequence[str],
    rank_col: str,
) -> int:
    """Estimate the matches per band from a sample. The estimate only affects task sizing."""
    if n_bands <= _BAND_SAMPLE_SIZE:
        return _DEFAULT_MATCHES_PER_BAND
    stride = -(-n_bands // _BAND_SAMPLE_SIZE)
    sample = bands.filter(xxhash64(band_id) % stride == 0).select(
        *keys, "rank_lo", "rank_hi"
    )
    matches = pool.join(broadcast(sample), list(keys)).filter(in_band(rank_col))
    return max(matches.count() * stride // n_bands, _DEFAULT_MATCHES_PER_BAND)


def _with_blocks(
    bands: DataFrame, programmes: DataFrame, keys: Sequence[str], rank_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each band to a block and replicate each programme to the blocks it may match.

    A small market is a single block. In a large market, a block holds bands of similar width and
    spans a few times that width, so a programme is replicated at most twice per doubling of width.
    """
    limit = min(_MAX_UNSPLIT_MARKET_SIZE, get_hot_key_threshold(bands.sparkSession))
    market_sizes = programmes.groupBy(*keys).agg(
        (F.count("*") > limit).alias("_is_large")
    )
    large_markets = materialize(market_sizes.filter("_is_large"))
    if large_markets.isEmpty():
        market_key = struct(*keys)
        return bands.withColumn(BLOCK, market_key), programmes.withColumn(
            BLOCK, market_key
        )

    def build_block_key(step: Column, index: Column) -> Column:
        return struct(
            *keys, step.cast("int").alias("step"), index.cast("int").alias("place")
        )

    first_bin = _rank_to_bin("rank_lo")
    last_bin = _rank_to_bin("rank_hi")
    step = when(
        col("_is_large") & has_band(), 2 ** ceil(log2(last_bin - first_bin + 2))
    )
    blocked_bands = lookup_join(bands, large_markets, keys).withColumn(
        BLOCK, build_block_key(step, first_bin / step)
    )
    block_ranges = (
        blocked_bands.filter(step.isNotNull())
        .groupBy(*keys, BLOCK)
        .agg(F.min("rank_lo").alias("rank_lo"), F.max("rank_hi").alias("rank_hi"))
    )
    to_split, unsplit = (
        programmes.join(large_markets, list(keys), how)
        for how in ("left_semi", "left_anti")
    )
    replicated = band_join(
        materialize(block_ranges), BLOCK, to_split, keys, rank_col
    ).drop("rank_lo", "rank_hi")
    unsplit = unsplit.withColumn(BLOCK, build_block_key(lit(None), lit(None)))
    return blocked_bands.drop("_is_large"), unsplit.unionByName(replicated)


def _salt_hot_blocks(df: DataFrame, hot: HotKeys, salt: Column) -> DataFrame:
    # Use the same salt bucket expression on both sides of the join. If only one side were
    # nullable, Spark would cast the other side's block key and shuffle it a second time.
    salt_bucket = pmod("_salt", "_left_parts").alias("_part")
    salted = hot.with_parts(df).withColumn("_salt", salt)
    return salted.withColumn(BLOCK, struct(f"{BLOCK}.*", salt_bucket)).select(
        *df.columns
    )


class RankedProgrammes:
    """Ranked programmes prepared for repeated band joins that return numbered match lists.

    Each list is numbered in a single task unless it may be too large. Programme counts per bin give
    an upper bound on list length, so the few oversized lists are isolated before the join.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str] = MARKET_KEYS,
        rank_col: str = "pool_rank",
    ):
        self._rows = materialise_for_reuse(rows.dropna(subset=rank_col))
        self._keys = keys
        self._rank = rank_col
        self._per_bin = None
        if find_hot_keys(self._rows, keys):
            self._per_bin = materialize(
                bin_ranks(self._rows, rank_col).groupBy(*keys, BIN).count()
            )

    def numbered_lists(
        self,
        bands: DataFrame,
        band_id: str,
        order: Order,
        output_col: str,
        summarise: Callable[..., DataFrame] = lambda matches, *keys: matches,
    ) -> DataFrame:
        """Return each band's matches or their summary, numbered from 1 in the int ``output_col``.

        ``summarise`` takes the matches and the grouping columns. The result retains ``BLOCK``.
        """
        bands = materialise_for_reuse(bands)
        group_keys = [band_id, BLOCK]
        hot_bands = self._long_lists(bands, band_id)
        join_args = self._rows, self._keys, self._rank
        matches = band_join_in_blocks(hot_bands.without(bands), band_id, *join_args)
        entries = summarise(matches, *group_keys)
        numbered = with_row_number(
            entries, group_keys, order, output_col, hot=HotKeys(group_keys)
        )
        if hot_bands:
            matches = band_join(hot_bands.only(bands), band_id, *join_args)
            entries = materialize(summarise(matches, band_id))
            hot_numbered = with_row_number(
                entries, [band_id], order, output_col, hot=hot_bands
            )
            numbered = numbered.unionByName(hot_numbered, allowMissingColumns=True)
        return numbered.withColumn(output_col, col(output_col).cast("int"))

    def _long_lists(self, bands: DataFrame, band_id: str) -> HotKeys:
        if self._per_bin is None:
            return HotKeys([band_id])
        bin_counts = lookup_join(
            bin_bands(bands), self._per_bin, [*self._keys, BIN], "inner"
        )
        return find_hot_keys(bin_counts, [band_id], weight="count")


class RankBoundary(NamedTuple):
    """A boundary in a market's rank order, just before or after the programmes at ``rank``."""

    rank: str
    side: int


def below(rank_col: str) -> RankBoundary:
    """Return an exclusive boundary covering ranks less than ``rank_col``."""
    return RankBoundary(rank_col, _BEFORE)


def up_to(rank_col: str) -> RankBoundary:
    """Return an inclusive boundary covering ranks less than or equal to ``rank_col``."""
    return RankBoundary(rank_col, _AFTER)


BAND_BOUNDARIES = {"lo": below("rank_lo"), "hi": up_to("rank_hi")}


def with_cumulative_totals(
    probes: DataFrame,
    probe_id: str,
    pool: DataFrame,
    boundaries: Mapping[str, RankBoundary],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative totals of the pool rows in each probe's market, up to each boundary.

    A boundary ``b`` adds the count ``n_b`` and, for each pool column ``c`` in ``sums``, the sum
    ``c_b``. A band's total is the difference between two boundaries. Boundaries and pool ranks are
    sorted together, so the cost does not depend on the number of programmes in a band.
    """
    rank_totals = (
        pool.filter(col("pool_rank").isNotNull())
        .groupBy(*MARKET_KEYS, col("pool_rank").alias("_rank"))
        .agg(
            F.count("*").alias("_n"), *[F.sum(name).alias(f"_{name}") for name in sums]
        )
        .withColumn("_side", lit(_PROGRAMMES))
    )
    boundary_structs = [
        struct(
            lit(name).alias("_mark"),
            col(boundary.rank).cast("double").alias("_rank"),
            lit(boundary.side).alias("_side"),
        )
        for name, boundary in boundaries.items()
    ]
    combined = probes.select("*", inline(array(*boundary_structs))).unionByName(
        rank_totals, allowMissingColumns=True
    )
    measures = ["n", *sums]
    running_sums = {f"_{name}": sum_before(col(f"_{name}")) for name in measures}
    return (
        with_running_aggregates(
            combined, MARKET_KEYS, ["_rank", "_side", probe_id], running_sums
        )
        .filter(col("_side") != _PROGRAMMES)
        .groupBy(*probes.columns)
        .agg(
            *[
                F.max(when(col("_mark") == boundary, col(f"_{name}"))).alias(
                    f"{name}_{boundary}"
                )
                for name in measures
                for boundary in boundaries
            ]
        )
    )


def with_rank_order(pool: DataFrame) -> DataFrame:
    """Drop unranked pool rows and add ``place``, the 0-based position by rank in each market."""
    ranked = pool.filter(col("pool_rank").isNotNull())
    numbered = with_row_number(ranked, MARKET_KEYS, ["pool_rank", "pool_id"], "place")
    return numbered.withColumn("place", col("place") - 1)


def with_neighbours(
    probes: DataFrame,
    probe_id: str,
    pool: DataFrame,
    start_positions: Mapping[str, Column],
    length: int,
) -> DataFrame:
    """Add arrays of consecutive pool rows from each probe's market, ordered by rank.

    ``start_positions`` maps each new column to the position of its first row, usually derived from
    a ``with_cumulative_totals`` count over the same pool. Each array holds ``(pool_rank, pool_id)``
    for the ``length`` positions starting there, omitting any that are out of range.
    """
    # Blocks of 2 * length rows overlap by half, so every requested slice fits within one block.
    block_index = floor(col("place") / length)
    blocks = (
        with_rank_order(pool.select(*MARKET_KEYS, "pool_rank", "pool_id"))
        .withColumn("_block", explode(array(block_index - 1, block_index)))
        .groupBy(*MARKET_KEYS, "_block")
        .agg(sort_array(collect_list(struct("pool_rank", "pool_id"))).alias("_rows"))
    )
    spark = probes.sparkSession
    probes, blocks = run_concurrently(
        spark, partial(materialize, probes), partial(materialize, blocks)
    )
    probes = repartition_if_small(probes, probe_id)
    for output_col, start in start_positions.items():
        clamped_start = greatest(start, lit(0))
        offset = clamped_start % length
        count = start + length - clamped_start
        neighbours = F.slice("_rows", offset.cast("int") + 1, count.cast("int"))
        keyed_probes = probes.withColumn("_block", floor(clamped_start / length))
        probes = (
            lookup_join(keyed_probes, blocks, [*MARKET_KEYS, "_block"])
            .withColumn(output_col, coalesce(neighbours, array()))
            .drop("_block", "_rows")
        )
    return probes
