"""Connected components and PageRank over edge tables with the columns ``src`` and ``dst``."""

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnull, least, lit, when
from pyspark.sql.pandas.types import to_arrow_schema

from cutline.operators.skew import HotKeys, find_hot_keys, lookup_join, salted_join
from cutline.sizing import get_hot_key_threshold
from cutline.storage import make_iteration_materializer, materialize

# Iterations between lineage truncations. Iterations in one plan reuse a single edge shuffle.
_CHECKPOINT_INTERVAL = 5
_FLOW_COLUMNS = ["src", "dst", "share"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the minimum node id connected to it.

    Each task first applies path compression to its own partition. The large-star and small-star
    steps of Kiveris et al. (2014) then alternate until every component is a star. The number of
    iterations is logarithmic in the longest path, and the edge count never increases.
    """
    oriented = edges.selectExpr("greatest(src, dst) AS src", "least(src, dst) AS dst")
    checkpoint = make_iteration_materializer(edges.sparkSession)
    edges = checkpoint(oriented.where("src > dst").distinct())
    edges = checkpoint(_compress_paths_per_partition(edges))
    while not _is_star_forest(edges):
        edges = checkpoint(_run_star_iteration(edges))
    return edges.toDF("node", "component")


def _compress_paths_per_partition(edges: DataFrame) -> DataFrame:
    chunk_size = get_hot_key_threshold(edges.sparkSession)
    schema = to_arrow_schema(edges.schema)

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        while roots := _find_component_roots(islice(pairs, chunk_size)):
            yield pa.record_batch([list(roots), list(roots.values())], schema=schema)

    # Coalesce so that fewer paths cross partition boundaries.
    return edges.coalesce(edges.count() // chunk_size + 1).mapInArrow(
        compress_paths, edges.schema
    )


def _find_component_roots(edges: Iterable[tuple]) -> dict:
    """Map each non-root node to the minimum node in its component, using union-find."""
    parents = {}

    def find_root(node):
        path = []
        while node in parents:
            path.append(node)
            node = parents[node]
        parents.update(dict.fromkeys(path, node))
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in parents}


def _run_star_iteration(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.union(edges.select("dst", "src"))
    hot = find_hot_keys(symmetric_edges, ["src"])
    return _small_star(_large_star(symmetric_edges, hot), hot)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        expr("any(points) AND count(*) > 1 AS is_inner")
    )
    return nodes.where("is_inner").isEmpty()


def _with_min_neighbour(edges: DataFrame, hot: HotKeys) -> DataFrame:
    min_neighbours = edges.groupBy("src").agg(
        least("src", F.min("dst")).alias("lowest")
    )
    return salted_join(edges, min_neighbours, hot)


def _large_star(symmetric_edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(symmetric_edges, hot)
        .where("dst > src")
        .selectExpr("dst AS src", "lowest AS dst")
    )


def _small_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    relinked = _with_min_neighbour(edges, hot).selectExpr(
        "if(dst = lowest, src, dst) src", "lowest dst"
    )
    return relinked.distinct()


def page_rank(
    edges: DataFrame, nodes: DataFrame, passes: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` per ``node`` after ``passes`` iterations from uniform scores.

    A node distributes its score in proportion to the ``weight`` of its outgoing edges, or uniformly
    to all nodes if it has none. The scores sum to 1.

    Uniformly distributed mass is stored once, in a virtual *hub* node whose value is added to every
    node's own. Each iteration is then just a join and a sum, with no global aggregate to wait for.
    """
    if passes < 1:
        raise ValueError("passes must be at least 1")
    n_nodes = max(nodes.count(), 1)
    # Wrap ids in arrays to make joins null-safe for the hub's null id.
    node = array("node")
    hub = array(lit(None).cast(nodes.schema["node"].dataType))
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    edge_flows = lookup_join(edges, out_weights, ["src"]).select(
        array("src"), array("dst"), damping * expr("weight / outgoing")
    )
    teleport_share = when(isnull("outgoing"), 1.0).otherwise(1 - damping) / n_nodes
    to_hub = nodes.join(out_weights, expr("node = src"), "left").select(
        node, hub, teleport_share
    )
    flows = edge_flows.union(to_hub).toDF(*_FLOW_COLUMNS)
    from_hub = (
        flows.groupBy("dst")
        .agg(F.sum("share").alias("share"))
        .select(hub, "dst", "share")
    )
    flows = materialize(flows.union(from_hub).hint("rebalance", "dst"))

    hot = find_hot_keys(flows, ["src"])
    checkpoint = make_iteration_materializer(edges.sparkSession)
    mass = _propagate_scores(
        flows.where(col("src") == hub).withColumn("amount", lit(1 / n_nodes))
    )
    for iteration in range(2, passes + 1):
        mass = _propagate_scores(salted_join(flows, mass, hot))
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == passes:
            mass = checkpoint(mass)
    final_flows = nodes.select(explode(array(node, hub)), node, lit(1.0)).toDF(
        *_FLOW_COLUMNS
    )
    scores = _propagate_scores(lookup_join(final_flows, mass, ["src"], "inner"))
    return scores.selectExpr("src[0] AS node", "amount AS score")


def _propagate_scores(flows: DataFrame) -> DataFrame:
    return flows.groupBy(col("dst").alias("src")).agg(
        expr("sum(amount * share) AS amount")
    )
