"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared scratch space, so losing an executor only recomputes its partitions of the
current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by

from landfall.operators.edge_merging import local_leaders
from landfall.runtime.scratch import materialize
from landfall.runtime.session import session_defaults

# A task merges about a million edges at a time, so split the edges of high-degree nodes at about that size.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def _assign_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader, the minimum-rank node reachable within any single task. Ranks are hashes."""
    candidates = (
        edges.hint("rebalance", "a")
        .selectExpr(
            "a", "b", f"xxhash64(a, {seed}) AS rank_a", f"xxhash64(b, {seed}) AS rank_b"
        )
        .mapInArrow(local_leaders, "node bigint, leader bigint, rank bigint")
    )
    with session_defaults(edges.sparkSession, _SMALL_PARTITION_CONF):
        return materialize(
            candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))
        )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their leaders, then drop self-loops and duplicate edges."""
    return (
        edges.join(leaders.toDF("a", "new_a"), "a")
        .join(leaders.toDF("b", "new_b"), "b")
        .filter("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for undirected edges ``a, b`` (bigint). A component's ID is one of its nodes.

    Each iteration contracts nodes into randomly ranked leaders. This shrinks the graph by a constant factor even
    for a single long chain, and by far more when adjacent edges share a partition. The edges of high-degree nodes
    are distributed across tasks like any others.
    """
    leader_mappings = []
    edges = materialize(edges)
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            _assign_representatives(edges, seed=len(leader_mappings))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = leaders.join(components.toDF("leader", "final"), "leader", "left")
        components = joined.select("node", coalesce("final", "leader"))
    return components.toDF("node", "component")


def resolve_chain_ends(edges: DataFrame) -> DataFrame:
    """Resolve ``node, successor`` edges (one per node) to terminal nodes, returning ``node, end, hops``.

    Uses pointer jumping, which doubles the distance covered in each iteration. Once an iteration resolves no new
    nodes, the unresolved nodes are exactly those that lead into a cycle. Their ``end`` and ``hops`` are null.
    """
    non_terminal_nodes = edges.select(
        col("node").alias("successor"), lit(True).alias("goes_on")
    )
    paths = materialize(
        edges.join(non_terminal_nodes, "successor", "left").selectExpr(
            "node", "successor AS end", "1L AS hops", "goes_on IS NULL AS arrived"
        )
    )
    unresolved_count = paths.filter("NOT arrived").count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        next_paths = paths.toDF("end", "next_end", "next_hops", "next_arrived")
        paths = materialize(
            paths.join(next_paths, "end", "left").selectExpr(
                "node",
                "coalesce(next_end, end) AS end",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_arrived, arrived) AS arrived",
            )
        )
        unresolved_count, previous_count = (
            paths.filter("NOT arrived").count(),
            unresolved_count,
        )
    return paths.selectExpr(
        "node", "IF(arrived, end, NULL) AS end", "IF(arrived, hops, NULL) AS hops"
    )
