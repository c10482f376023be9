"""Graph computations over the movie incidence of a bridge, without building pairs.

Two codes (companies or countries) are linked when a movie carries both.
Listing every linked pair grows with the square of a movie's list and of a
popular code's movies, so both algorithms work on the incidence itself --
one row per distinct (code, movie) -- and route every step through movies.

Iterations cut their lineage with reliable checkpoints in the shared
checkpoint folder, so a lost executor recomputes at most a few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.scratch import cut_lineage

STEPS_PER_CHECK = 10


def incidence(bridge: DataFrame, code: str) -> DataFrame:
    """Distinct ``(node, movie)`` pairs of a bridge."""
    return bridge.select(F.col(code).alias("node"), F.col("movie_tmdb_id").cast("string").alias("movie")).distinct()


def connected_components(inc: DataFrame, max_iter: int = 200) -> DataFrame:
    """``(node, component)``: the least node (by code point) of each node's component.

    Each round moves the least label across movies (node -> movie -> node),
    then jumps every label to its own label's label, which halves path
    lengths, so the number of rounds grows with the logarithm of the diameter.
    """
    inc = cut_lineage(inc)
    labels = cut_lineage(inc.select("node").distinct().withColumn("label", F.col("node")))
    for i in range(max_iter):
        per_movie = inc.join(labels, "node").groupBy("movie").agg(F.min("label").alias("ml"))
        spread = inc.join(per_movie, "movie").groupBy("node").agg(F.min("ml").alias("nl"))
        moved = labels.join(spread, "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label"))
        parent = moved.select(F.col("node").alias("label"), F.col("label").alias("pl"))
        jumped = moved.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("pl", "label")).alias("label"))
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still changed after {max_iter} rounds")
    return labels.select(F.col("node"), F.col("label").alias("component"))


def weighted_rank(inc: DataFrame, damping: float = 0.85, tol: float = 1e-11, max_iter: int = 400) -> DataFrame:
    """``(node, score)``: the stationary vector of the weighted random walk with restarts.

    The link weight of two nodes is the number of movies they share, so with
    ``B`` the node x movie incidence the weights are ``B B^T`` without the
    diagonal.  A step of the walk is computed as two aggregations through
    movies -- ``z(m) = sum of x(a)/deg(a) over nodes a of m``, then
    ``u(b) = sum of z(m) over movies m of b, minus b's own share`` -- so no
    node pair is ever formed.  Nodes without links, and the restart
    probability, spread their mass uniformly.

    Because the restart and the jumps from nodes without links are both
    uniform, the scores are proportional to the solution of
    ``y = damping * y P + 1`` where nodes without links pass nothing on; the
    iteration therefore needs no global sum per step, and ``STEPS_PER_CHECK``
    steps are chained before each convergence check and checkpoint.  Stops
    when the L1 change relative to the total is below ``tol``.
    """
    inc = cut_lineage(inc)
    size = inc.groupBy("movie").agg(F.count(F.lit(1)).alias("k"))
    nodes = (inc.join(size, "movie").groupBy("node")
             .agg(F.sum(F.col("k") - 1).alias("deg"), F.count(F.lit(1)).alias("n_movies")))
    nodes = cut_lineage(nodes)
    linked = cut_lineage(inc.join(nodes.where(F.col("deg") > 0).select("node", "deg"), "node"))
    # Nodes without links only ever receive the restart share (y = 1), so the
    # iteration carries the linked nodes alone and adds the others at the end.
    y = cut_lineage(nodes.where(F.col("deg") > 0).select("node", F.lit(1.0).alias("y")))
    ratio = damping ** 2 / (1.0 - damping ** 2)
    for _ in range(0, max_iter, STEPS_PER_CHECK):
        step = y
        for _ in range(STEPS_PER_CHECK - 2):
            step = _rank_step(linked, step, damping)
        two_on = _rank_step(linked, _rank_step(linked, step, damping), damping)
        # Within each connected component the slowest error terms (eigenvalues
        # +1 and -1 of the walk) shrink by exactly damping**2 every two steps;
        # extrapolating over two steps removes them.
        step = two_on.join(step.withColumnRenamed("y", "y_before"), "node").select(
            "node", (F.col("y") + F.lit(ratio) * (F.col("y") - F.col("y_before"))).alias("y"))
        step = cut_lineage(step.join(y.withColumnRenamed("y", "y_prev"), "node"))
        stats = step.agg(F.sum(F.abs(F.col("y") - F.col("y_prev"))).alias("delta"),
                         F.sum("y").alias("total")).first()
        y = step.select("node", "y")
        if stats["total"] is None or stats["delta"] <= tol * stats["total"]:
            break
    else:
        raise RuntimeError(f"scores still changed after {max_iter} steps")
    y = y.unionByName(nodes.where(F.col("deg") == 0).select("node", F.lit(1.0).alias("y")))
    total = y.agg(F.sum("y")).first()[0] or 1.0
    return y.select("node", (F.col("y") / F.lit(total)).alias("score"))


def _rank_step(linked: DataFrame, y: DataFrame, damping: float) -> DataFrame:
    """One step of ``y = damping * y P + 1``, routed through the movies.

    ``linked`` is the incidence of linked nodes with their degree.  Each
    movie's total share is a window sum over its own incidence rows, and every
    row passes that total minus its own share back to its node.  The previous
    vector is read once, so chained steps keep a linear plan.
    """
    rows = linked.join(y, "node").withColumn("w", F.col("y") / F.col("deg"))
    rows = rows.withColumn("z", F.sum("w").over(Window.partitionBy("movie")))
    u = rows.groupBy("node").agg(F.sum(F.col("z") - F.col("w")).alias("u"))
    return u.select("node", (F.lit(1.0) + F.lit(damping) * F.col("u")).alias("y"))
