"""Mix document sources to target weights.

Every source gets a budget of words. Whole passes over a source (epochs) come first; the rest of its
budget is a weighted sample of its documents by the method of Efraimidis and Spirakis: each
document draws an exponential key divided by its quality, and documents are taken in ascending order
of keys until the budget is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.ordered import running_totals
from feedlens.llm.words import without, word_count
from feedlens.sources.storage import fresh_output_dir, write_table
from feedlens.sources.tables import load_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
SEED = 42
#: Characters that prose has few of.
NOISE = "0123456789#*$%&|<>=_{}[]~^!"


def quality(text: Column) -> Column:
    """Share of a text's characters that aren't digits or symbols, 0.05 at least; 1 for NULL or no text."""
    share = F.length(without(text, NOISE)) / F.length(text)
    return F.greatest(F.lit(0.05), F.when(F.length(text) > 0, share).otherwise(F.lit(1.0)))


def draw(seed: int, weight: Column, *identity: Column) -> Column:
    """Exponential key of a document: fixed by the seed and the columns of ``identity``, small for a high weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / weight


def measured(documents: DataFrame, seed: int = SEED, weight: Column | None = None) -> DataFrame:
    """``documents`` (doc_id, text, source) with their ``size`` in words and their ``draw``.

    Columns of these names are replaced. Rows equal in doc_id and text draw the same key, so they
    are taken or left together. ``weight`` is the quality of a document, by default that of its characters; one below 0.05
    counts as 0.05, and one that is missing or not a number as 1.
    """
    text = F.col("text")
    given = quality(text) if weight is None else F.greatest(F.lit(0.05), F.coalesce(F.nanvl(weight.cast("double"), F.lit(1.0)), F.lit(1.0)))
    return documents.withColumns({"size": word_count(text), "draw": draw(seed, given, F.col("doc_id"), text)})


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add a ``target`` in words to each row of ``sizes`` (source, source_size).

    Sources in code point order, NULL last, take the weights in turn, again and again. Together they
    share as many words as all have; none gets over ``max_epochs`` times its own size, and
    what it can't take goes to the others by weight. That makes the target of an uncapped source its
    weight times one common level, which follows from running sums over the sources ordered by the
    level at which they reach their cap.
    """
    ranked = running_totals(sizes, [], [F.col("source").asc_nulls_last()], {"_rank": F.lit(1)})
    turn = F.array(*[F.lit(float(w)) for w in weights])[((F.col("_rank") - 1) % len(weights)).cast("int")]
    capped = ranked.withColumns({"_weight": turn, "_cap": (F.col("source_size") * max_epochs).cast("double")})
    capped = capped.withColumn("_level", F.col("_cap") / F.col("_weight"))
    filled = running_totals(capped, [], [F.col("_level"), F.col("_rank")], {"_caps": F.col("_cap"), "_weights": F.col("_weight")})
    filled = write_table(filled, fresh_output_dir(sizes.sparkSession, "mixing-levels"))
    whole = filled.agg(F.sum("source_size").alias("words"), F.sum("_weight").alias("weight")).first()
    words, weight = whole["words"] or 0, whole["weight"] or 0.0
    # The first source that isn't capped sets the level: those before it take their caps.
    level = (F.lit(float(words)) - (F.col("_caps") - F.col("_cap"))) / (F.lit(weight) - (F.col("_weights") - F.col("_weight")))
    reached = filled.where(level <= F.col("_level")).agg(F.min_by(level, F.struct("_level", "_rank")).alias("level")).first()["level"]
    target = F.col("_cap") if reached is None else F.least(F.col("_cap"), F.col("_weight") * F.lit(reached))
    return filled.select("source", "source_size", target.alias("target"))


def source_plan(documents: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How to take each source of ``documents`` (source, size, draw): one stored row per source.

    Columns: source, source_size, target, ``epochs`` (whole passes) and ``last_draw``, the key up to
    which documents are taken once more (NULL: none). The sample ends at the document whose middle
    the remaining budget reaches, so a source misses its target by half a document at most, all rows with one draw counting as one document.
    """
    spark = documents.sparkSession
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(write_table(sizes, fresh_output_dir(spark, "source-sizes")), weights, max_epochs)
    targets = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)))
    targets = write_table(targets, fresh_output_dir(spark, "source-targets"))
    keyed = documents.where(F.col("size") > 0).select("source", "size", "draw")
    sampled = running_totals(keyed, ["source"], [F.col("draw")], {"_words": F.col("size")})
    rest = targets.select(F.col("source").alias("_source"), (F.col("target") - F.col("epochs") * F.col("source_size")).alias("_rest"))
    cuts = (
        sampled.join(rest, F.col("source").eqNullSafe(F.col("_source")))
        .where((F.col("_rest") > 0) & (F.col("_words") - F.col("size") / 2 <= F.col("_rest")))
        .groupBy("_source")
        .agg(F.max("draw").alias("last_draw"))
    )
    plan = targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    return write_table(plan, fresh_output_dir(spark, "mixing-plan"))


def taken(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """``documents`` (source, size, draw) with source_size, target, ``copies`` and ``taken`` (copies times size)."""
    chosen = plan.withColumnRenamed("source", "_source")
    joined = documents.drop("source_size", "target", "copies", "taken").join(chosen, F.col("source").eqNullSafe(F.col("_source")), "left")
    again = F.coalesce((F.col("draw") <= F.col("last_draw")).cast("long"), F.lit(0))
    joined = joined.withColumn("copies", F.col("epochs") + again)
    return joined.withColumn("taken", F.col("copies") * F.col("size")).drop("_source", "epochs", "last_draw")


def mixed_documents(documents: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED, weight: str | None = None) -> DataFrame:
    """The mix itself: each document as many times as its source's plan takes it, with its own columns.

    ``weight`` names a column with the documents' quality, such as a classifier's score. NULL sources form a source of their own; a NULL text has no words and follows the whole epochs.
    No documents give no documents.
    """
    row = documents.select("doc_id", "text", "source", F.struct("*").alias("row"))
    rows = measured(row, seed, F.col("row")[weight] if weight else None)
    narrow = rows.select("source", "size", "draw")
    plan = source_plan(write_table(narrow, fresh_output_dir(documents.sparkSession, "mixing-draws")), weights, max_epochs)
    return taken(rows, plan).where(F.col("copies") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document: doc_id, source, size, source_size, target, copies, taken."""
    narrow = measured(load_table(spark, folder, "documents").select("doc_id", "text", "source")).drop("text")
    documents = write_table(narrow, fresh_output_dir(spark, "mixing-draws"))
    return taken(documents, source_plan(documents)).drop("draw")
