"""Mix documents so that each source contributes its target number of words.

Rates come from entropy balancing: among all rates between 0 and ``max_copies`` that meet
the token constraints, the ones closest to 1 in relative entropy.  They tilt exponentially
with a document's size, r = R / (1 + (R - 1) exp(-lambda size)), with one multiplier lambda
per source.  The dual problem is convex and is solved by Newton steps, each a grouped sum
over the sizes that occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfmap.llm.storage import narrow_side, saved
from shelfmap.llm.words import source_key, words
from shelfmap.operators.relational import row_index, seeded_unit
from shelfmap.sources.tables import read_table

#: Newton steps at most, and the relative error of the expected words that ends them sooner.
STEPS, PRECISION = 40, 1e-7
#: Steps in which documents' turns to be rounded up are ordered within a source.
TURNS = 4096
#: Passes that close the gap which rounding leaves between a source and its target.
PASSES = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """Share all words among the sources by weight, no source above ``max_copies`` times its own.

    ``sizes`` has one row per source with ``key``, ``source`` and ``source_size``.  Weights
    go to the sources in code-point order, null last, and repeat.  What a full source can't
    take is shared anew: a common level L rises until the sum of min(cap, L * weight) is all.
    """
    numbered = row_index(sizes, [F.col("source").asc_nulls_last()], "position")
    by_turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("position") % len(weights) + 1).cast("int"))
    shares = numbered.select("key", "source_size", by_turn.alias("weight"), (F.col("source_size") * float(max_copies)).alias("cap"))
    total = shares.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, F.lit(False)
    while True:
        spoken_for, weight = shares.agg(F.sum(F.when(full, F.col("cap")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        higher = (total - spoken_for) / weight if weight else level
        if higher <= level:
            return shares.select("key", "source_size", F.least("cap", F.col("weight") * level).alias("target"))
        level = higher
        full = F.col("cap") <= F.col("weight") * level


def _rate(size: Column, multiplier: Column, most: int) -> Column:
    return most / (1 + (most - 1) * F.exp(-multiplier * size))


def balanced_multipliers(histogram: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """Solve each source's dual: ``key, source_size, target, unit, multiplier`` (null for a full source).

    ``histogram`` counts the documents of each ``key`` and ``size``.  Sizes are measured in
    the source's mean size ``unit``.  A Newton step that leaves the bracket known so far is
    replaced by its middle, or by a doubling while there is no bracket yet.
    """
    units = histogram.groupBy("key").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("unit"))
    state = saved(targets.join(units, "key").withColumns({
        "low": F.lit(-1.0), "high": F.lit(1.0), "multiplier": F.when(F.col("target") < F.col("source_size") * float(most), F.lit(0.0))}))
    for _ in range(STEPS):
        rate = _rate(F.col("size") / F.col("unit"), F.col("multiplier"), most)
        words_of = F.col("size") * F.col("n")
        sums = (histogram.join(narrow_side(state), "key").where("multiplier is not null and source_size > 0")
                .groupBy("key").agg(F.sum(words_of * rate).alias("reached"),
                                    F.sum(words_of * F.col("size") / F.col("unit") * rate * (1 - rate / most)).alias("slope")))
        over = F.col("reached") - F.col("target")
        stepped = F.col("multiplier") - over / F.greatest("slope", F.lit(1e-12))
        high = F.when(over > 0, F.col("multiplier")).when(F.col("multiplier") >= F.col("high"), F.col("high") * 2).otherwise(F.col("high"))
        low = F.when(over <= 0, F.col("multiplier")).when(F.col("multiplier") <= F.col("low"), F.col("low") * 2).otherwise(F.col("low"))
        state = saved(state.join(sums, "key", "left").withColumns({"new_low": F.coalesce(low, "low"), "new_high": F.coalesce(high, "high")}).select(
            "key", "source_size", "target", "unit", F.col("new_low").alias("low"), F.col("new_high").alias("high"),
            F.when(F.col("reached").isNull() | (F.abs(over) <= PRECISION * F.col("target")), F.col("multiplier"))
            .when((stepped > F.col("new_low")) & (stepped < F.col("new_high")), stepped)
            .otherwise((F.col("new_low") + F.col("new_high")) / 2).alias("multiplier"),
            F.coalesce(F.abs(over) > PRECISION * F.col("target"), F.lit(False)).alias("open")))
        if not state.where("open").limit(1).count():
            break
        state = state.drop("open")
    return saved(state.select("key", "source_size", "target", "unit", F.round("multiplier", 9).alias("multiplier")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (1, 2, 3), max_copies: int = 3, seed: int = 11) -> DataFrame:
    """Decide how many copies of each document a mix takes.

    A document's size is its number of words.  Each source's rates add up to its target (see
    ``source_targets``).  Rounding gives every document the whole part of its rate, and one
    copy more to those whose turn comes before the source's target is reached; turns are a
    fixed pseudo-random order that favours large remainders.

    Returns ``doc_id, size, source_size, target, taken, copies`` for every input row.  Null
    and empty texts have size 0 and are taken once.  Rows without an id or with a repeated one
    are rounded like others, equal ones alike.  A table without words has targets of 0.
    """
    rows = saved(docs.select(F.col(id_col).cast("long").alias("doc_id"), source_key(F.col(source_col)).alias("key"),
                             F.col(source_col).cast("string").alias("source"), F.size(words(F.col(text_col))).cast("long").alias("size")))
    histogram = saved(rows.groupBy("key", "source", "size").agg(F.count("*").alias("n")))
    sizes = histogram.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    solved = balanced_multipliers(histogram, saved(source_targets(sizes, weights, max_copies)), max_copies)

    rate = F.when(F.col("size") == 0, 1.0).when(F.col("multiplier").isNull(), float(max_copies)).otherwise(
        _rate(F.col("size") / F.col("unit"), F.col("multiplier"), max_copies))
    rated = rows.join(narrow_side(solved), "key").withColumn("rate", rate).withColumn("whole", F.floor("rate"))
    left = F.col("rate") - F.col("whole")
    turn = F.least(F.floor(seeded_unit(seed, F.col("doc_id"), F.col("size")) / left * (TURNS // 4)), F.lit(TURNS))
    rated = saved(rated.select("key", "doc_id", "size", "source_size", "target", "whole", F.when(left > 0, turn).alias("turn")))

    # Each pass gives one copy more to the documents whose turn comes before the gap is full,
    # and later passes fill what is left of the gap with smaller documents.
    cuts = saved(rated.groupBy("key").agg((F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("gap_0")))
    extra = F.lit(False)
    for i in range(PASSES):
        fits = ~extra & (F.col("size") <= F.col(f"gap_{i}"))
        turns = (rated.join(narrow_side(cuts), "key").where(fits & F.col("turn").isNotNull()).groupBy("key", "turn")
                 .agg(F.sum("size").alias("words"), F.first(f"gap_{i}").alias("gap")))
        reached = F.sum("words").over(Window.partitionBy("key").orderBy("turn"))  # over TURNS rows per source at most
        filled = turns.withColumn("reached", reached).where("reached <= gap").groupBy("key").agg(
            F.max("turn").alias(f"last_{i}"), F.max("reached").alias("filled"))
        cuts = saved(cuts.join(filled, "key", "left").withColumn(f"gap_{i + 1}", F.col(f"gap_{i}") - F.coalesce("filled", F.lit(0))).drop("filled"))
        extra = extra | (fits & F.coalesce(F.col("turn") <= F.col(f"last_{i}"), F.lit(False)))
    return (rated.join(narrow_side(cuts), "key").withColumn("copies", F.col("whole") + extra.cast("long"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents with the source weights 1, 2, 3, repeating."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
