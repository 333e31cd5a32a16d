"""Distributed seat allocation, equivalent to processing students sequentially in priority order.

Claims are first partitioned into independent connected components (the ``contest`` column), since
students who never compete for a programme, directly or transitively, can be allocated separately.
A component that fits in one task is allocated there in priority order. Larger ones are reduced
until they fit by parallel passes, each of which resolves every claim whose outcome is already
determined and typically halves the component.
"""

from collections import Counter
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cutline.operators.graph import connected_components
from cutline.operators.ordered import (
    sum_before,
    with_row_number,
    with_running_aggregates,
)
from cutline.operators.skew import lookup_join
from cutline.sizing import get_hot_key_threshold, repartition_for_compute
from cutline.storage import make_iteration_materializer, materialize

_PRIORITY_ORDER = ["student_rank", "student_id"]
_PREFERENCE_ORDER = ["choice_no", "choice_id"]
_CLAIM_COLUMNS = ["contest", *_PRIORITY_ORDER, *_PREFERENCE_ORDER, "pool_id", "seats"]
_SEAT_COLUMNS = ["student_id", "pool_id", "choice_no"]

# A pass that leaves more than this fraction of claims unresolved has stalled on a long displacement
# chain. The highest-priority claims are then allocated directly, in batches that double in size up
# to ``_MAX_QUEUE_HEAD_LENGTH`` times the normal task size.
_STALL_RATIO = 0.9
_MAX_QUEUE_HEAD_LENGTH = 16


def allocate_seats(claims: DataFrame) -> DataFrame:
    """Return the ``student_id``, ``pool_id`` and ``choice_no`` of every allocated seat.

    Each claim is one student's choice of a programme: ``student_id``, ``student_rank``,
    ``choice_no``, ``choice_id``, ``pool_id``, the programme's positive ``seats``, and its
    ``region``. Regions are only a partitioning hint and do not affect the result.
    """
    threshold = get_hot_key_threshold(claims.sparkSession)
    claims = _with_contest_ids(materialize(claims)).select(*_CLAIM_COLUMNS)
    allocations = []
    prev_n_unresolved = float("inf")
    head_size = threshold
    materialize_iteration = make_iteration_materializer(claims.sparkSession)
    while True:
        large_contests = materialize(
            claims.groupBy("contest").count().filter(col("count") > threshold)
        )
        allocated = _allocate_small_contests(
            claims.join(large_contests, "contest", "left_anti")
        ).select(*_SEAT_COLUMNS)
        n_unresolved = large_contests.agg(F.sum("count")).first()[0]
        if not n_unresolved:
            return reduce(DataFrame.union, allocations, allocated)
        allocations.append(materialize(allocated))
        claims = claims.join(large_contests, "contest", "left_semi")
        if n_unresolved > _STALL_RATIO * prev_n_unresolved:
            accepted = _allocate_small_contests(_get_queue_head(claims, head_size))
            prev_n_unresolved = float("inf")
            head_size = min(2 * head_size, _MAX_QUEUE_HEAD_LENGTH * threshold)
        else:
            claims = _prune_infeasible_claims(claims)
            accepted = claims.filter("is_sure AND is_best")
            prev_n_unresolved = n_unresolved
        allocations.append(materialize(accepted.select(*_SEAT_COLUMNS)))
        claims = materialize_iteration(_get_remaining_claims(claims, allocations[-1]))


def _with_contest_ids(claims: DataFrame) -> DataFrame:
    """Add a ``contest`` ID for each connected component of regions linked by shared students."""
    student_regions = claims.select("student_id", "region").distinct()
    min_regions = student_regions.groupBy("student_id").agg(
        F.min("region").alias("dst")
    )
    edges = lookup_join(student_regions, min_regions, ["student_id"]).withColumnRenamed(
        "region", "src"
    )
    components = connected_components(edges).withColumnRenamed("node", "region")
    joined = lookup_join(claims, components, ["region"])
    return joined.withColumn("contest", coalesce("component", "region"))


def _allocate_small_contests(claims: DataFrame) -> DataFrame:
    """Return the accepted claims. Each contest must be small enough to fit in a single task."""
    partitioned = repartition_for_compute(claims.select(*_CLAIM_COLUMNS), "contest")
    return partitioned.groupBy("contest").applyInArrow(
        _allocate_in_priority_order, partitioned.schema
    )


def _allocate_in_priority_order(claims: pa.Table) -> pa.Table:
    sorted_claims = claims.sort_by(
        [(name, "ascending") for name in _PRIORITY_ORDER + _PREFERENCE_ORDER]
    )
    columns = (
        sorted_claims.select(["student_id", "pool_id", "seats"]).to_pydict().values()
    )
    filled_seats = Counter()
    accepted_indices = []
    last_allocated_student = None
    for i, (student, programme, seats) in enumerate(zip(*columns)):
        if student != last_allocated_student and filled_seats[programme] < seats:
            filled_seats[programme] += 1
            last_allocated_student = student
            accepted_indices.append(i)
    return sorted_claims.take(pa.array(accepted_indices, pa.int64()))


def _get_queue_head(claims: DataFrame, size: int) -> DataFrame:
    """Return each contest's first ``size`` claims, whose outcome later claims cannot affect."""
    numbered = with_row_number(
        claims, ["contest"], _PRIORITY_ORDER + _PREFERENCE_ORDER, "position"
    )
    return numbered.filter(col("position") <= size)


def _prune_infeasible_claims(claims: DataFrame) -> DataFrame:
    """Drop infeasible claims and add the ``is_sure`` and ``is_best`` flags to the rest.

    A claim is infeasible if higher-priority students fill the programme with their top remaining
    choices. It is guaranteed (``is_sure``) if a seat remains even when every higher-priority claim
    is accepted, in which case the student's less preferred claims are dropped too. ``is_best``
    flags each student's top remaining choice.
    """
    one = lit(1)
    ranked = with_running_aggregates(
        claims, ["student_id"], _PREFERENCE_ORDER, {"n_better": sum_before(one)}
    )
    priority_aggs = {
        "n_ahead": sum_before(one),
        "n_keen_ahead": sum_before((col("n_better") == 0).cast("int")),
    }
    with_priority = with_running_aggregates(
        ranked, ["pool_id"], _PRIORITY_ORDER, priority_aggs
    )
    feasible = materialize(
        with_priority.filter("n_keen_ahead < seats").selectExpr(
            *_CLAIM_COLUMNS, "n_ahead < seats AS is_sure"
        )
    )
    preference_aggs = {
        "n_better": sum_before(one),
        "n_sure": sum_before(col("is_sure").cast("int")),
    }
    reranked = with_running_aggregates(
        feasible, ["student_id"], _PREFERENCE_ORDER, preference_aggs
    )
    return reranked.filter("n_sure = 0").withColumn("is_best", col("n_better") == 0)


def _get_remaining_claims(claims: DataFrame, allocated: DataFrame) -> DataFrame:
    """Return unallocated students' claims on programmes with capacity left, updating ``seats``."""
    pending = claims.join(allocated, "student_id", "left_anti")
    with_counts = lookup_join(
        pending, allocated.groupBy("pool_id").count(), ["pool_id"]
    )
    remaining_seats = col("seats") - coalesce("count", lit(0)).cast("int")
    return (
        with_counts.withColumn("seats", remaining_seats)
        .filter("seats > 0")
        .select(*_CLAIM_COLUMNS)
    )
