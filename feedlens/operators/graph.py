"""Stationary rank of a weighted directed graph (PageRank with uniform teleport and dangling mass)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.sources.storage import materialize


def stationary_rank(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    iterations_per_checkpoint: int = 4,
    max_iterations: int = 600,
) -> DataFrame:
    """Rank per node: rank(v) = (1-d)/N + d * (sum_u rank(u) w(u,v)/W(u) + dangling mass / N).

    ``edges`` has (src, dst, weight) without self loops; ``nodes`` has (node). Rather than carrying
    the dangling mass (a global sum per step), it iterates y <- 1 + d * P^T y, whose fixed point is
    proportional to the rank, and normalises once at the end. Only nodes with incoming edges are
    stored (every other node has y = 1), so a step is one left join of the edge table with y and
    one aggregation by destination, with no action.

    Every ``iterations_per_checkpoint`` steps y is checkpointed to the session's checkpoint
    directory (cutting lineage and surviving executor loss) and compared with the previous round.
    The ratio of two successive round changes estimates how fast the error shrinks; when it is
    below one, y jumps to the extrapolated limit of that geometric decay (Aitken-style
    extrapolation, as in the PageRank acceleration literature) and iteration continues from
    there. Iteration stops when the relative L1 change over a round drops below ``tolerance``.
    """
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    transfer = materialize(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("_p"))
    )
    nodes = materialize(nodes.select("node").distinct())

    def step(y: DataFrame) -> DataFrame:
        flow = transfer.join(y.withColumnRenamed("node", "src"), "src", "left").select(
            "dst", (F.col("_p") * F.coalesce(F.col("y"), F.lit(1.0))).alias("_f")
        )
        return flow.groupBy(F.col("dst").alias("node")).agg(
            (F.lit(1.0) + F.lit(damping) * F.sum("_f")).alias("y")
        )

    y = materialize(step(transfer.select(F.col("dst").alias("node"), F.lit(1.0).alias("y")).limit(0)))
    done = 1
    last_change = None
    while done < max_iterations:
        before = y
        for _ in range(iterations_per_checkpoint):
            y = step(y)
        y = materialize(y)
        done += iterations_per_checkpoint
        paired = y.join(before.withColumnRenamed("y", "_y0"), "node")
        stats = paired.agg(F.sum(F.abs(F.col("y") - F.col("_y0"))).alias("a"), F.sum("y").alias("s")).first()
        if stats["a"] is None or stats["a"] / stats["s"] < tolerance:
            break
        ratio = stats["a"] / last_change if last_change else None
        last_change = stats["a"]
        if ratio is not None and 0.0 < ratio < 0.999:
            jump = ratio / (1.0 - ratio)
            y = materialize(paired.select("node", (F.col("y") + (F.col("y") - F.col("_y0")) * F.lit(jump)).alias("y")))
            last_change = None
    else:
        raise RuntimeError(f"the rank didn't converge to {tolerance} within {max_iterations} steps; a lower damping needs fewer")
    full = nodes.join(y, "node", "left").select("node", F.coalesce(F.col("y"), F.lit(1.0)).alias("y"))
    total = full.select(F.sum("y")).scalar()
    return full.select("node", (F.col("y") / total).alias("rank"))


def resource_rank(transitions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Rank of site paths from visitor movement: nodes are the paths of the transition table,
    edges from_path -> to_path weighted by transitions, self pairs left out.

    The transition table is checkpointed first, so the sessionisation behind it runs once.
    """
    transitions = materialize(transitions)
    edges = transitions.where(F.col("from_path") != F.col("to_path")).select(
        F.col("from_path").alias("src"), F.col("to_path").alias("dst"), F.col("transitions").cast("double").alias("weight")
    )
    nodes = transitions.select(F.col("from_path").alias("node")).unionByName(
        transitions.select(F.col("to_path").alias("node"))
    )
    return stationary_rank(edges, nodes, damping).select(F.col("node").alias("path"), "rank")
