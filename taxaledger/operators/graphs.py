"""Graph traversal to any depth in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after an executor failure to part of one iteration. Graphs may contain dangling references, cycles
and nodes with a very high in-degree.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from taxaledger.functions.logic import first_match, holds
from taxaledger.operators.frames import union_tables
from taxaledger.operators.joins import skew_aware_join, shuffle_join
from taxaledger.workspace import materialize, materialize_and_count

# Possible outcomes of a traversal.
REACHED = "reached"
BROKEN = "broken"
LOOP = "loop"


def follow_links(
    df: DataFrame, key: str, link_col: str, is_target: Column
) -> DataFrame:
    """Follow `link_col` from each node to the nearest one matching `is_target`, itself included.

    Returns the unique `key` and an `ending`: reached, broken (null or dangling link) or loop
    (cycle). When reached, `goal` is the target's key and `hops` is the distance to it.
    """
    at_target = holds(is_target)
    initial_paths = df.select(
        col(key).alias("id"),
        when(at_target, col(key)).otherwise(col(link_col)).alias("next"),
        first_match({REACHED: at_target, BROKEN: col(link_col).isNull()}).alias(
            "ending"
        ),
        when(at_target, 0).otherwise(1).cast("bigint").alias("hops"),
    )
    paths = _run_pointer_jumping(
        initial_paths, {"hops": col("hops") + col("onward.hops")}, sees_loops=False
    )
    is_reached = col("ending") == REACHED
    return paths.select(
        col("id").alias(key),
        coalesce("ending", lit(LOOP)).alias("ending"),
        when(is_reached, col("next")).alias("goal"),
        when(is_reached, col("hops")).cast("int").alias("hops"),
    )


def sum_over_descendants(
    df: DataFrame, key: str, link_col: str, nearest: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return each node's `path` of ancestor keys along `link_col`, nearest first.

    The `ending` is reached (null link), broken (dangling link) or loop (cycle). Each entry of
    `nearest` adds a column with the key of the first node that satisfies its condition, starting
    from the node itself.
    """
    nearest = nearest or {}
    initial_paths = df.select(
        col(key).alias("id"),
        col(link_col).alias("next"),
        when(col(link_col).isNull(), REACHED).alias("ending"),
        array(key).alias("seen"),
        *(when(condition, col(key)).alias(name) for name, condition in nearest.items()),
    )
    # Each node has one outgoing link, so a path finds no new nodes once it revisits one.
    updates = {
        "ending": when(arrays_overlap("seen", "onward.seen"), LOOP).otherwise(
            col("ending")
        ),
        "seen": coalesce(array_union("seen", "onward.seen"), "seen"),
        **{name: coalesce(name, f"onward.{name}") for name in nearest},
    }
    # Most nodes are leaves, so run pointer jumping on parents only, then extend every path once.
    parents = initial_paths.join(
        initial_paths.select(col("next").alias("id")).distinct(), "id", "left_semi"
    )
    parent_paths = _run_pointer_jumping(parents, updates, sees_loops=True)
    paths = union_tables(
        [
            initial_paths.filter(~_is_open()),
            _extend_walks(initial_paths, parent_paths, updates),
        ]
    )
    ancestors = F.slice("seen", 2, size("seen"))
    return paths.select(
        col("id").alias(key), ancestors.alias("path"), "ending", *nearest
    )


def descendant_sums(
    df: DataFrame, key: str, link_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Sum `count_cols` over the descendants of each unique `key`, excluding the node itself.

    In each iteration, a node sends its partial sum to the node it links to, and the link distance
    then doubles. An iteration holds one row per input row, regardless of depth. Nodes in a cycle
    are all descendants of each other, so they share the total of the cycle's minimum key.
    """
    count_exprs = (f"bigint({name}) AS {name}" for name in count_cols)
    nodes = materialize(
        df.selectExpr(f"{key} AS id", f"{link_col} AS next", *count_exprs), "counts"
    )
    cycle_nodes = _find_loop_members(nodes.select("id", "next"))
    acyclic_link = expr(
        "CASE WHEN lowest IS NULL THEN next WHEN lowest != id THEN lowest END"
    )
    tree = (
        nodes.join(cycle_nodes, "id", "left")
        .withColumn("next", acyclic_link)
        .drop("lowest")
    )

    has_link = col("next").isNotNull()
    sums, link_count = materialize_and_count(tree, "sums", has_link)
    while link_count:
        by_target = sums.filter(has_link).groupBy(col("next").alias("id"))
        incoming = by_target.agg(
            struct(*(F.sum(name).alias(name) for name in count_cols)).alias("more")
        )
        with_next_hop = skew_aware_join(
            sums, sums.selectExpr("id AS next", "next AS beyond"), "next"
        )
        updated = shuffle_join(with_next_hop, incoming, "id").selectExpr(
            "id",
            "beyond AS next",
            *(f"{c} + coalesce(more.{c}, 0) AS {c}" for c in count_cols),
        )
        sums, link_count = materialize_and_count(updated, "sums", has_link)

    sources = nodes.join(cycle_nodes, "id", "left").withColumn(
        "source", coalesce("lowest", "id")
    )
    totals = sums.select(col("id").alias("source"), struct(*count_cols).alias("total"))
    descendant_totals = (f"total.{name} - {name} AS {name}" for name in count_cols)
    return skew_aware_join(sources, totals, "source").selectExpr(
        f"id AS {key}", *descendant_totals
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Given undirected edges (a, b), map each linked `id` to the minimum id of its `component`.

    The minimum id itself has no row. This is the alternating large-star and small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    canonical_edges = links.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = materialize(canonical_edges.distinct(), "edges")
    steps = [_small_star, _large_star]
    unchanged_steps = 0
    while unchanged_steps < len(steps):
        new_edges = (
            steps[0](edges).groupBy("high", "low").agg(bool_or("moved").alias("moved"))
        )
        edges, moved_count = materialize_and_count(new_edges, "edges", col("moved"))
        unchanged_steps = 0 if moved_count else unchanged_steps + 1
        steps.reverse()
    return edges.select(col("high").alias("id"), col("low").alias("component"))


def _find_loop_members(links: DataFrame) -> DataFrame:
    """Return each `id` on a cycle of `next` links, with the cycle's minimum id as `lowest`.

    Each iteration keeps the nodes with an incoming link and doubles their link distance. At
    convergence, only cycles remain and each node has traversed its entire cycle.
    """
    paths, count = materialize_and_count(links.withColumn("lowest", col("id")), "loops")
    converged = False
    while count and not converged:
        targets = paths.join(
            paths.select(col("next").alias("id")).distinct(), "id", "left_semi"
        )
        successors = paths.selectExpr("id AS next", "next AS beyond", "lowest AS seen")
        extended = skew_aware_join(
            targets, successors, "next", "inner", counted_in=paths
        ).selectExpr(
            "id",
            "beyond AS next",
            "least(lowest, seen) AS lowest",
            "seen < lowest AS moved",
        )
        paths, new_count = materialize_and_count(extended, "loops")
        converged = new_count == count and paths.filter("moved").isEmpty()
        count = new_count
    return paths.select("id", "lowest")


def _run_pointer_jumping(
    initial_paths: DataFrame, updates: Mapping[str, Column], sees_loops: bool
) -> DataFrame:
    """Self-join the paths, doubling their length in each iteration, until all have terminated.

    `sees_loops` means that `updates` detects cycles. Otherwise, stop after an iteration in which no
    path terminates and return the remaining paths as open. This is safe because, among the paths
    that can terminate, the one closest to its end always does so in the next iteration.
    """
    is_open = _is_open()
    paths, open_count = materialize_and_count(initial_paths, "walks", is_open)
    completed: list[DataFrame] = []
    while open_count:
        extended = _extend_walks(paths, union_tables([*completed, paths]), updates)
        completed.append(paths.filter(~is_open))
        paths, new_open_count = materialize_and_count(extended, "walks", is_open)
        if new_open_count == open_count and not sees_loops:
            break
        open_count = new_open_count
    return union_tables([*completed, paths])


def _extend_walks(
    paths: DataFrame, extensions: DataFrame, updates: Mapping[str, Column]
) -> DataFrame:
    """Extend each open path with the path in `extensions` that starts at its `next` node.

    A path has an `id`, the `next` id to visit and an `ending`, which is null while it is open.
    `updates` computes the other columns from the current row and the `onward` struct.
    """
    successors = extensions.select(
        col("id").alias("next"), struct(*extensions.drop("id").columns).alias("onward")
    )
    pointer_updates = {
        "next": col("onward.next"),
        "ending": when(col("onward").isNull(), BROKEN).otherwise(col("onward.ending")),
    }
    joined = skew_aware_join(paths.filter(_is_open()), successors, "next")
    return joined.withColumns(pointer_updates).withColumns(updates).drop("onward")


def _is_open() -> Column:
    return col("ending").isNull()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum lower neighbour, if any."""
    min_neighbours = edges.groupBy(col("high").alias("end")).agg(
        F.min("low").alias("lowest")
    )
    return skew_aware_join(
        edges.withColumn("end", col("low")), min_neighbours, "end"
    ).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other lower neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    is_moved = col("low") != col("lowest")
    return skew_aware_join(edges, min_neighbours, "high").select(
        when(is_moved, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        is_moved.alias("moved"),
    )
