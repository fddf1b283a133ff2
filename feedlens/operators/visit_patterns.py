"""What visitors do within a session: steps taken in order, and pages opened together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.timeparts import MICROS_PER_SECOND
from feedlens.operators.access import is_error
from feedlens.operators.sessions import sliced_requests, with_session
from feedlens.sources.storage import materialize

CHECKOUT_STEPS = ("catalog", "cart", "checkout", "orders")


def first_part(resource: Column) -> Column:
    """The resource after its leading '/' up to the next '/' or '?'; empty without a leading '/'."""
    return F.regexp_extract(resource, "^/([^/?]*)", 1)


def _steps_taken(moments: DataFrame, steps: int, limit: int) -> DataFrame:
    """Add ``reached``, how far the chain of steps has come at each of ``moments`` (ip, session_start, time, step), for 1 to ``steps``.

    A chain no longer than the limit lies within two neighbouring stretches of that length, so each moment is looked at in
    its own stretch and as the latter half of a pair. Thus no window holds more than two limits of time, however long a session.

    For each step in turn, a running maximum keeps the latest start of a chain that has come that far.
    """
    stretch = F.floor(F.col("time") / F.lit(max(limit, 1)))
    pairs = moments.withColumn("pair", F.explode(F.array(stretch, stretch + 1)))
    so_far = Window.partitionBy("ip", "session_start", "pair").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = pairs.withColumn("start", F.col("time")).withColumn("reached", F.when(F.col("step") == 1, F.lit(1)).otherwise(F.lit(0)))
    for step in range(1, steps):
        rows = rows.withColumn("start", F.max(F.when(F.col("step") == step, F.col("start"))).over(so_far))
        in_time = (F.col("step") == step + 1) & (F.col("time") - F.col("start") <= limit)
        rows = rows.withColumn("reached", F.when(in_time, F.lit(step + 1)).otherwise(F.col("reached")))
    return rows


def checkout_funnel(timed: DataFrame, steps: tuple[str, ...] = CHECKOUT_STEPS, limit_seconds: int = 3600, gap_seconds: int = 1800) -> DataFrame:
    """How many sessions take the ``steps`` in order, the last at most ``limit_seconds`` after the first.

    Columns: step (from 1), name, sessions and pct (of those that take the first). A request takes the step named by the first
    part of its path, unless it failed. Requests of one instant count as in order. Steps must differ.

    The log is parsed once. What moves is one row per address and half hour, with the distinct moments of its steps.
    """
    if len(set(steps)) < len(steps) or not steps:
        raise ValueError("steps must differ, and there must be one at least")
    rows = sliced_requests(timed, gap_seconds)
    number = F.array_position(F.array(*[F.lit(s) for s in steps]), first_part(F.col("resource"))).cast("int")
    moment = F.struct(F.unix_micros("event_ts").alias("time"), number.alias("step"))
    slices = rows.groupBy("ip", "slice").agg(
        F.min("event_ts").alias("begin"), F.max("event_ts").alias("end"),
        F.collect_set(F.when(~is_error(F.col("status")) & (number > 0), moment)).alias("moments"),
    )
    moments = with_session(slices, gap_seconds).select("ip", "session_start", F.inline("moments"))
    taken = _steps_taken(moments, len(steps), limit_seconds * MICROS_PER_SECOND)
    per_session = taken.groupBy("ip", "session_start").agg(F.max("reached").alias("reached"))
    counts = per_session.agg(*[F.count_if(F.col("reached") >= k).alias(f"s{k}") for k in range(1, len(steps) + 1)])
    lines = [F.struct(F.lit(k).alias("step"), F.lit(name).alias("name"), F.col(f"s{k}").alias("sessions"), F.try_divide(f"s{k}", "s1").alias("share")) for k, name in enumerate(steps, 1)]
    return counts.select(F.inline(F.array(*lines))).select("step", "name", "sessions", (F.col("share") * 100).alias("pct"))


def session_paths(timed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """The distinct paths that each session requested without an error: (ip, session_start, path)."""
    per_path = materialize(
        sliced_requests(timed, gap_seconds).groupBy("ip", "slice", "path")
        .agg(F.min("event_ts").alias("begin"), F.max("event_ts").alias("end"), F.max(~is_error(F.col("status"))).alias("found"))
    )
    slices = per_path.groupBy("ip", "slice").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    starts = with_session(slices, gap_seconds).select("ip", "slice", "session_start")
    return per_path.where("found").join(starts, ["ip", "slice"]).select("ip", "session_start", "path").distinct()


def pages_visited_together(timed: DataFrame, share: float = 0.01, min_clients: int = 10, gap_seconds: int = 1800) -> DataFrame:
    """Sets of two or more paths found together in at least ``share`` of the sessions with two or more paths.

    Columns: paths (sorted), sessions, clients (their distinct addresses, at least ``min_clients``) and lift, which is how many
    times more sessions hold the set than if its paths were independent.

    Rare paths are dropped before baskets are put together, so a basket holds frequent paths only, however many pages a
    crawler opens. Sets are then looked up in baskets by their rarest path.
    """
    found = session_paths(timed, gap_seconds)
    sessions = found.groupBy("ip", "session_start").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("ip", "session_start")
    found = materialize(found.join(sessions, ["ip", "session_start"]))
    total = found.select("ip", "session_start").distinct().count()
    enough = F.lit(Decimal(str(share))) * total
    per_path = materialize(found.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= enough))
    frequent = found.join(per_path, "path")
    baskets = materialize(frequent.groupBy("ip", "session_start").agg(F.collect_set("path").alias("basket")).where(F.size("basket") > 1))
    # The miner works with a rounded share of the baskets it is given; the exact limit follows.
    held = max(baskets.count(), 1)
    miner = FPGrowth(itemsCol="basket", minSupport=min(1.0, max(0.0, (share * total - 0.5) / held)))
    sets = miner.fit(baskets).freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= enough))
    sets = materialize(sets.select(F.sort_array("items").alias("paths"), F.col("freq").alias("sessions")))
    single = sets.select("paths", "sessions", F.explode("paths").alias("path")).join(per_path, "path")
    measured = single.groupBy("paths", "sessions").agg(
        (F.first("sessions") / total / F.product(F.col("n") / total)).alias("lift"), F.min_by("path", F.struct("n", "path")).alias("rarest")
    )
    holding = baskets.select("ip", "basket", F.explode("basket").alias("rarest")).join(measured, "rarest").where(F.size(F.array_except("paths", "basket")) == 0)
    clients = holding.select("paths", "sessions", "lift", "ip").distinct().groupBy("paths", "sessions", "lift").agg(F.count(F.lit(1)).alias("clients"))
    return clients.where(F.col("clients") >= min_clients).select("paths", "sessions", "clients", "lift")
