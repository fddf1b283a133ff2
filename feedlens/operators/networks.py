"""Requests by client network: busy ranges, and blocked clients that were served all the same.

Addresses are turned into bits once per distinct address. Requests are counted per address, or per address and second,
before they move, so a client that sends a third of all requests weighs no more than any other.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.access_fields import edge_server
from feedlens.functions.addresses import address_bits_udf, network_name_udf
from feedlens.functions.timeparts import MICROS_PER_DAY
from feedlens.sources.storage import materialize

#: Lengths of the networks that are looked at, from single addresses up, for IPv4 and IPv6.
LENGTHS = ((32, 128), (24, 64), (16, 48), (8, 32))
#: End of a block that is still in force, in microseconds.
NEVER = (1 << 63) - 1


def busy_networks(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Networks that hold over ``share`` of all requests without counting busy networks inside them.

    Columns: network, requests (all from its addresses) and ``rest`` (those from no busy network inside). Networks are
    the ranges of ``LENGTHS``. What isn't an address counts in the whole only.

    Each length is summed up from the one below, so the log is read once and the tables shrink at every step.
    """
    per_ip = materialize(requests.groupBy("ip").agg(F.count(F.lit(1)).alias("requests")))
    limit = per_ip.select(F.sum("requests")).scalar() * F.lit(Decimal(str(share)))
    level = per_ip.select(address_bits_udf("ip").alias("bits"), "requests", F.col("requests").alias("rest")).where("bits IS NOT NULL")
    found = []
    for v4, v6 in LENGTHS:
        range_bits = F.left("bits", F.when(F.startswith("bits", F.lit("4")), F.lit(v4 + 1)).otherwise(F.lit(v6 + 1)))
        level = level.groupBy(range_bits.alias("bits")).agg(F.sum("requests").alias("requests"), F.sum("rest").alias("rest"))
        busy = F.col("rest") > limit
        found.append(level.where(busy))
        level = level.select("bits", "requests", F.when(busy, F.lit(0)).otherwise(F.col("rest")).alias("rest"))
    networks = found[0]
    for other in found[1:]:
        networks = networks.unionByName(other)
    return networks.select(network_name_udf("bits").alias("network"), "requests", "rest")


def block_spans(entries: DataFrame) -> DataFrame:
    """When each network was blocked: (network, bits, since, until), in microseconds and without overlaps.

    ``entries`` are (network, blocked_from, blocked_until); those of another form than an address with an optional
    '/length', or that end before they start, hold nothing.
    """
    address = F.substring_index("network", "/", 1)
    length = F.when(F.contains("network", F.lit("/")), F.regexp_extract("network", r"^[^/]*/([0-9]{1,3})\z", 1).try_cast("int")).otherwise(F.length("whole") - 1)
    parsed = entries.select(
        "network", address_bits_udf(address).alias("whole"), F.unix_micros("blocked_from").alias("since"),
        F.coalesce(F.unix_micros("blocked_until"), F.lit(NEVER)).alias("until"),
    ).withColumn("length", length)
    valid = parsed.where((F.col("length") < F.length("whole")) & (F.col("since") < F.col("until")))
    valid = valid.select("network", F.left("whole", F.col("length") + 1).alias("bits"), "since", "until").distinct()
    order = Window.partitionBy("network", "bits").orderBy("since", "until")
    earlier = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begun = valid.withColumn("begins", F.when(earlier >= F.col("since"), F.lit(0)).otherwise(F.lit(1)))
    numbered = begun.withColumn("span", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("network", "bits", "span").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("span")


def blocked_clients_served(timed: DataFrame, entries: DataFrame) -> DataFrame:
    """Per edge server and blocked network, requests that came while the block was in force, and those answered.

    Columns: server, network, requests, served (status below 400), clients (addresses served) and last_served. A request
    counts once for each blocked network that holds its address, and only if it has an event time.

    Networks meet distinct addresses by their leading bits, one lookup for each length on the list. Blocks then meet
    requests day by day, so that neither a long list nor a busy client makes one large group.
    """
    spans = materialize(block_spans(entries))
    lengths = [row[0] for row in spans.select(F.length("bits")).distinct().collect()]  # 162 at most
    time = F.unix_micros("event_ts")
    seen = timed.where("event_ts IS NOT NULL").groupBy(edge_server(F.col("file_name")).alias("server"), "ip", time.alias("time"))
    seen = seen.agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") < 400).alias("served"))
    addresses = materialize(seen.groupBy("ip").agg(F.min("time").alias("first"), F.max("time").alias("last")))
    first, last = addresses.select(F.min("first")).scalar(), addresses.select(F.max("last")).scalar()
    addresses = addresses.withColumn("whole", address_bits_udf("ip"))
    fitting = F.array(*[F.left("whole", F.lit(n)) for n in sorted(lengths)]).cast("array<string>")
    prefixes = addresses.where("whole IS NOT NULL").select("ip", F.explode(F.array_distinct(fitting)).alias("bits"))
    covered = prefixes.join(spans.select("network", "bits").distinct(), "bits").select("ip", "network")
    clipped = spans.select("network", "since", "until", F.greatest("since", first).alias("from"), F.least(F.col("until") - 1, last).alias("to")).where("from <= to")
    day = lambda micros: F.floor(micros / F.lit(MICROS_PER_DAY))
    days = clipped.select("network", "since", "until", F.explode(F.sequence(day(F.col("from")), day(F.col("to")))).alias("day"))
    hits = seen.join(covered, "ip").withColumn("day", day(F.col("time"))).join(days, ["network", "day"]).where("time >= since AND time < until")
    per_client = hits.groupBy("server", "network", "ip").agg(
        F.sum("requests").alias("requests"), F.sum("served").alias("served"), F.max(F.when(F.col("served") > 0, F.col("time"))).alias("last")
    )
    return per_client.groupBy("server", "network").agg(
        F.sum("requests").alias("requests"), F.sum("served").alias("served"), F.count_if(F.col("served") > 0).alias("clients"),
        F.timestamp_micros(F.max("last")).alias("last_served"),
    )
