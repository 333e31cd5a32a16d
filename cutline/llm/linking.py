"""Connected components of similar nodes, given buckets where every similar pair co-occurs.

A bucket of near duplicates may hold a third of the corpus, so its pairs are never enumerated. Each
task takes a group of bounded weight and emits only enough links to connect its similar members.

1. Near duplicates share many buckets. Buckets with the same minimum member are merged, so members
   are shuffled about once rather than once per bucket. If every member names one of its buckets as
   its ``home``, a bucket is merged into its most frequent home instead, which merges more buckets.
2. A bucket too heavy for one group is split into slices with two different hash seeds, and each
   slice is linked internally. The slices overlap, so a cluster of near duplicates becomes one
   component.
3. A split bucket that still spans several components is resolved exactly: every slice of members
   outside its heaviest component is compared with every other slice. Pairs within that component
   are skipped, because they are already connected.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, max_by, xxhash64

from cutline.llm import corpus
from cutline.llm.arrays import run_starts, iter_row_slices
from cutline.operators.graph import connected_components
from cutline.operators.skew import lookup_join
from cutline.sizing import get_task_count

DEFAULT_SLICE_WEIGHT = 512

_ROWS_PER_BATCH = 1024
_ROWS_PER_BULK_BATCH = 4096

# Takes rows of ``group``, ``node`` and ``payload``, sorted by group, and yields node pairs that
# connect the similar nodes in each group.
Linker = corpus.BatchTransform


def make_per_group_linker(
    link_fn: Callable[[list[dict]], Iterable[tuple[int, int]]],
) -> Linker:
    """Build a linker from a function that maps one group's payloads to index pairs."""

    def iter_links(rows: Iterable[dict]) -> Iterator[tuple[bytes, bytes]]:
        for _, group in groupby(rows, itemgetter("group")):
            nodes, payloads = zip(*map(itemgetter("node", "payload"), group))
            yield from (
                (nodes[src], nodes[dst]) for src, dst in link_fn(list(payloads))
            )

    def link_groups(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        links = iter_links(
            row
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        while chunk := list(islice(links, _ROWS_PER_BATCH)):
            yield list(zip(*chunk))

    return link_groups


def make_batched_linker(
    find_leaders: Callable[[pa.StructArray, np.ndarray], np.ndarray],
) -> Linker:
    """Build a linker from a function over the payloads and offsets of several complete groups.

    For each payload, ``find_leaders`` returns the index of the payload to link it to, or its own
    index if there is none.
    """

    def iter_links(
        rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[corpus.Columns]:
        for groups in iter_row_slices(offsets, _ROWS_PER_BULK_BATCH):
            chunk_offsets = offsets[groups.start : groups.stop + 1]
            chunk = rows[chunk_offsets[0] : chunk_offsets[-1]]
            leaders = find_leaders(chunk["payload"], chunk_offsets - chunk_offsets[0])
            followers = np.flatnonzero(leaders != np.arange(len(chunk)))
            yield chunk["node"].take(leaders[followers]), chunk["node"].take(followers)

    def link_groups(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        carryover = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*carryover, batch])
            group_starts = np.flatnonzero(run_starts(rows["group"].to_numpy()))
            yield from iter_links(rows, group_starts)
            carryover = [rows[group_starts[-1] :]]
        for rows in carryover:
            yield from iter_links(rows, np.array([0, len(rows)]))

    return link_groups


def link_within_buckets(
    members: DataFrame,
    payloads: DataFrame,
    linker: Linker,
    slice_weight: int,
    materialize: corpus.Materializer,
) -> DataFrame:
    """Return the ``component`` of every ``node`` linked to a smaller one, directly or transitively.

    ``members`` has columns ``bucket``, ``node`` and ``weight``. ``payloads`` maps each ``node``
    to a ``payload`` struct. The result does not depend on ``slice_weight``.
    """
    merged = _merge_buckets(members, materialize)
    slice_counts = merged.groupBy("bucket").agg(
        ceil(F.sum("weight") / slice_weight).alias("n_slices")
    )
    oversized_buckets = materialize(slice_counts.filter("n_slices > 1"))
    with_slice_counts = lookup_join(merged, oversized_buckets, ["bucket"])
    components = connected_components(
        _compute_links(_assign_slices(with_slice_counts), payloads, linker)
    )
    if oversized_buckets.isEmpty():
        return components
    split_members = materialize(
        with_component(materialize(with_slice_counts.dropna()), components)
    )
    if (
        tiles := materialize(_assign_tiles(split_members, slice_weight, materialize))
    ).isEmpty():
        return components
    return _merge_components(
        components, materialize(_compute_links(tiles, payloads, linker)), materialize
    )


def all_links_within_buckets(
    members: DataFrame,
    payloads: DataFrame,
    linker: Linker,
    slice_weight: int,
    materialize: corpus.Materializer,
) -> DataFrame:
    """Run ``linker`` over all pairs in each bucket and return distinct ``src``, ``dst`` links."""
    singletons = _merge_buckets(members, materialize).withColumn(
        "component", col("node")
    )
    return _compute_links(
        _assign_tiles(singletons, slice_weight, materialize), payloads, linker
    ).distinct()


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    labelled = lookup_join(df, components, ["node"])
    return labelled.withColumn("component", coalesce("component", "node"))


def _merge_components(
    components: DataFrame, links: DataFrame, materialize: corpus.Materializer
) -> DataFrame:
    """Merge the components connected by ``links`` without recomputing the existing ones."""
    for _ in ("src", "dst"):
        endpoints = with_component(links.toDF("node", "other"), components)
        links = materialize(endpoints.select("other", "component"))
    merged = connected_components(links.toDF("src", "dst"))
    relabelled = with_component(components.toDF("member", "node"), merged)
    return corpus.keep_result(merged.union(relabelled.select("member", "component")))


def _merge_buckets(members: DataFrame, materialize: corpus.Materializer) -> DataFrame:
    if "home" in members.columns:
        home_counts = members.groupBy("bucket", "home").count()
        merge_keys = home_counts.groupBy("bucket").agg(
            max_by("home", "count"), F.sum("count")
        )
    else:
        merge_keys = members.groupBy("bucket").agg(F.min(xxhash64("node")), count("*"))
    buckets = merge_keys.toDF("bucket", "name", "n_members")
    renamed = lookup_join(
        members, materialize(buckets.filter("n_members > 1")), ["bucket"], "inner"
    )
    return materialize(
        renamed.selectExpr("name AS bucket", "node", "weight").distinct()
    )


def _assign_slices(members: DataFrame) -> DataFrame:
    slice_id_expr = (
        "way -> xxhash64(bucket, way, pmod(xxhash64(bucket, way, node), n_slices))"
    )
    groups_expr = (
        f"if(n_slices IS NULL, array(bucket), transform(array(1, 2), {slice_id_expr}))"
    )
    return members.selectExpr(f"explode({groups_expr}) AS group", "node")


def _assign_tiles(
    members: DataFrame, slice_weight: int, materialize: corpus.Materializer
) -> DataFrame:
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    unresolved_buckets = (
        component_weights.groupBy("bucket")
        .agg(
            expr("max(struct(weight, component)) AS main"),
            F.sum("weight").alias("total"),
        )
        .filter("main.weight < total")
        .selectExpr(
            "bucket",
            "main.component AS main",
            f"ceil(main.weight / {slice_weight}) AS n_inner",
            f"ceil((total - main.weight) / {slice_weight}) AS n_outer",
        )
    )
    # Outer slices (outside the heaviest component) are numbered first. A tile is a pair of slices,
    # at least one of which is outer.
    own_slice_expr = (
        "if(component = main, n_outer + pmod(salt, n_inner), pmod(salt, n_outer))"
    )
    other_slices_expr = "sequence(0, n_outer - 1 + if(component = main, 0, n_inner))"
    return (
        lookup_join(members, materialize(unresolved_buckets), ["bucket"], "inner")
        .withColumn("salt", xxhash64("bucket", "node"))
        .selectExpr(
            "bucket",
            "node",
            f"{own_slice_expr} AS own",
            f"explode({other_slices_expr}) AS other",
        )
        .filter("own != other")
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS group", "node"
        )
    )


def _compute_links(groups: DataFrame, payloads: DataFrame, linker: Linker) -> DataFrame:
    with_payloads = groups.join(payloads, "node").repartition(
        get_task_count(groups.sparkSession), "group"
    )
    sorted_rows = with_payloads.sortWithinPartitions("group", "node")
    node_type = dict(payloads.dtypes)["node"]
    return corpus.map_batches(sorted_rows, linker, f"src {node_type}, dst {node_type}")
