"""Schema alignment: give each delivered column a business dimension.

A column catalog ``(dataset_id, position, column_name, ...)`` is matched against a
dimension dictionary ``(line_no, dimension, term)`` by exact name, by synonym bags,
by cosine similarity of token-count vectors or by string metrics.  Every job aligns
the whole catalog in one plan: names are deduplicated first, scored against the
(bounded) dictionary through equi-joins, and the best candidate per name is picked
with a partial-aggregating ``min(struct)`` so that a very frequent name never lands
in one task as a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmap.functions.metrics import (
    best_terms,
    jaro_winkler,
    jaro_winkler_upper_bound,
    levenshtein_similarity,
    with_jvm_metrics,
    with_string_metrics,
)
from shelfmap.functions.text import name_tokens
from shelfmap.operators.joins import bounded_broadcast
from shelfmap.operators.relational import row_index

DEFAULT_DIMENSION = "MISC"
SCORE_DIGITS = 9


# ---------------------------------------------------------------------------
# Inputs


def clean_dictionary(terms: DataFrame) -> DataFrame:
    """Dictionary lines without the header line, with every double quote removed from terms."""
    return terms.where(F.col("line_no") != 1).select(
        "line_no", "dimension", F.regexp_replace("term", '"', "").alias("term")
    )


def distinct_columns(catalog: DataFrame, cols: tuple = ("dataset_id", "position", "column_name")) -> DataFrame:
    """One row per (dataset_id, position); repeated catalog rows are identical copies,
    so a hash ``distinct`` over the needed columns keeps exactly one of them."""
    return catalog.select(*cols).distinct()


def distinct_names(catalog: DataFrame) -> DataFrame:
    return catalog.select("column_name").where(F.col("column_name").isNotNull()).distinct()


# ---------------------------------------------------------------------------
# Cosine similarity of token-count vectors


def token_count_vectors(df: DataFrame, key: str, tokens: Column) -> DataFrame:
    """Explode a token array into ``(key, token, cnt, norm2)`` with the vector's squared norm.

    Counting happens inside the row (the token list of one name), so no shuffle is needed.
    """
    with_tokens = df.select(key, tokens.alias("_toks")).where(F.size("_toks") > 0)
    counted = with_tokens.select(
        key,
        F.transform(
            F.array_distinct("_toks"),
            lambda t: F.struct(t.alias("token"), F.size(F.filter("_toks", lambda x: x == t)).alias("cnt")),
        ).alias("_vec"),
    )
    normed = counted.withColumn(
        "norm2", F.aggregate("_vec", F.lit(0).cast("bigint"), lambda acc, e: acc + e["cnt"] * e["cnt"])
    )
    return normed.select(key, "norm2", F.inline("_vec"))


def token_cosine_pairs(names: DataFrame, terms: DataFrame) -> DataFrame:
    """``(column_name, term, score)`` for every pair sharing a token (cosine > 0).

    ``names`` has a ``column_name`` column and ``terms`` a ``term`` column; both are
    deduplicated here.  Pairs without a shared token score 0 and never appear, so
    joining on the token is exact.  The term side is a bounded dictionary and is
    broadcast after a size check, which also keeps a very common token from skewing
    the join.
    """
    left = token_count_vectors(names.select("column_name").distinct(), "column_name", name_tokens("column_name"))
    right = token_count_vectors(terms.select("term").distinct(), "term", name_tokens("term"))
    right = bounded_broadcast(
        right.select("term", F.col("token").alias("_t"), F.col("cnt").alias("_c"), F.col("norm2").alias("_n"))
    )
    joined = left.join(right, left["token"] == right["_t"])
    dots = joined.groupBy("column_name", "term").agg(
        F.sum(F.col("cnt") * F.col("_c")).alias("_dot"),
        F.first("norm2").alias("_na"),
        F.first("_n").alias("_nb"),
    )
    return dots.select(
        "column_name", "term", (F.col("_dot") / F.sqrt(F.col("_na") * F.col("_nb"))).alias("score")
    ).where(F.col("score") > 0)


def best_by(df: DataFrame, key: str | list[str], order: list[Column], keep: list[str]) -> DataFrame:
    """Per key, the row that is smallest under ``order``; returns ``key`` plus ``keep`` columns.

    Implemented as ``min(struct(order..., keep...))`` so Spark combines map-side
    before the shuffle; a hot key costs one row per map task, not a group list.
    """
    keys = [key] if isinstance(key, str) else key
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in keep])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep])


# Bits of a packed candidate key for the dictionary rank of (term, dimension); 1e9 * 2^33 still fits a long.
_RANK_BITS = 33


def best_cosine_terms(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per name, the (dimension, term, score) with the highest 9-place score, ties to the
    smaller term, then the smaller dimension.

    The ordering is packed into one long, (1e9 - rounded score) * 2^33 + rank of
    (term, dimension) in the dictionary, so the pick is ``min`` and ``min_by`` over
    fixed-width values: a hash aggregate combined map-side, with no sort of the pairs.
    """
    term_dims = dictionary.select("term", "dimension").distinct()
    ranked = row_index(term_dims, [F.col("term"), F.col("dimension")], "_rank")
    if ranked.count() >= (1 << _RANK_BITS):
        raise ValueError("dictionary too large for packed ranking")
    ranked = bounded_broadcast(ranked)
    scaled = F.round(F.round("score", SCORE_DIGITS) * 10 ** SCORE_DIGITS).cast("long")
    packed = (F.lit(10 ** SCORE_DIGITS) - scaled) * F.lit(1 << _RANK_BITS) + F.col("_rank")
    candidates = pairs.join(ranked, "term").select("column_name", packed.alias("_key"), "score")
    best = candidates.groupBy("column_name").agg(F.min("_key").alias("_key"), F.min_by("score", "_key").alias("score"))
    decoded = best.withColumn("_rank", F.col("_key") % F.lit(1 << _RANK_BITS))
    return decoded.join(ranked, "_rank").select("column_name", "dimension", "term", "score")


def align_cosine(catalog: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each distinct (dataset_id, position) gets the dimension of its best cosine term.

    ``dictionary`` is the cleaned ``(dimension, term)`` table.  The best term has the
    highest score rounded to 9 places, then the smaller term, then the smaller
    dimension.  With no positive score the dimension is ``MISC`` with score 0.
    """
    pairs = token_cosine_pairs(distinct_names(catalog), dictionary)
    best = best_cosine_terms(pairs, dictionary)
    columns = distinct_columns(catalog)
    out = columns.join(best, "column_name", "left")
    return out.select(
        "dataset_id",
        "position",
        "column_name",
        F.coalesce("dimension", F.lit(DEFAULT_DIMENSION)).alias("dimension"),
        F.col("term").alias("matched_term"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def top_k_terms(pairs: DataFrame, k: int) -> DataFrame:
    """The k best terms per name by score rounded to 9 places, ties to the smaller term.

    ``row_number() <= k`` over a per-name window becomes a ``WindowGroupLimit`` that
    keeps k rows per name ahead of the window.  Pairs that are already partitioned by
    name (as the cosine pairs are) need no further shuffle; otherwise Spark also puts a
    partial limit before the shuffle, so each map task sends at most k rows per name.
    """
    w = Window.partitionBy("column_name").orderBy(F.round("score", SCORE_DIGITS).desc(), F.col("term"))
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("column_name", F.col("rank").cast("int"), "term", "score")


# ---------------------------------------------------------------------------
# Exact and synonym matching


def align_exact(catalog: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Case-sensitive equality of name and term; a term under several dimensions takes
    the dimension of its largest line number; no match gives ``MISC``."""
    latest = best_by(dictionary, "term", [-F.col("line_no")], ["dimension"])
    columns = distinct_columns(catalog)
    out = columns.join(bounded_broadcast(latest), columns["column_name"] == latest["term"], "left")
    return out.select(
        "dataset_id", "position", "column_name",
        F.coalesce("dimension", F.lit(DEFAULT_DIMENSION)).alias("dimension"),
    )


def parse_synonym_bags(bags: DataFrame) -> DataFrame:
    """``DIMENSION:term,term`` lines to distinct ``(dimension, term)`` rows (trimmed, no empties).

    A bag with no terms still contributes its dimension with a null term.
    """
    dim = F.trim(F.substring_index("bag_line", ":", 1))
    rest = F.when(F.instr("bag_line", ":") > 0, F.expr("substr(bag_line, instr(bag_line, ':') + 1)"))
    items = F.filter(F.transform(F.split(rest, ","), lambda t: F.trim(t)), lambda t: t != "")
    parsed = bags.where(F.instr("bag_line", ":") > 0).select(dim.alias("dimension"), items.alias("_items"))
    return parsed.select("dimension", F.explode_outer("_items").alias("term")).distinct()


def align_synonyms(catalog: DataFrame, bags: DataFrame, default: str = DEFAULT_DIMENSION) -> DataFrame:
    """A name that is a bag's dimension stays; else the smallest dimension whose bag holds it."""
    parsed = parse_synonym_bags(bags)
    dims = bounded_broadcast(parsed.select(F.col("dimension").alias("_self")).distinct())
    holders = bounded_broadcast(
        parsed.where(F.col("term").isNotNull()).groupBy("term").agg(F.min("dimension").alias("_bag_dim"))
    )
    columns = distinct_columns(catalog)
    out = (
        columns.join(dims, columns["column_name"] == dims["_self"], "left")
        .join(holders, columns["column_name"] == holders["term"], "left")
    )
    return out.select(
        "dataset_id", "position", "column_name",
        F.coalesce("_self", "_bag_dim", F.lit(default)).alias("dimension"),
    )


def cells_by_dimension(rows: DataFrame, aligned: DataFrame) -> DataFrame:
    """Regroup the cells of data rows ``(row_id, dataset_id, cells)`` by the dimension of their column.

    ``aligned`` has one ``(dataset_id, position, dimension)`` row per header position.  Returns
    ``(row_id, dataset_id, dimension, cells)``, with the cells of a dimension in position order.
    A cell that the row doesn't have is null; one without a header position counts as ``MISC``.
    Only the layouts, one row per dataset, are joined to the data rows: cells aren't shuffled by dimension.
    """
    groups = aligned.groupBy("dataset_id", "dimension").agg(F.array_sort(F.collect_list("position")).alias("positions"))
    layouts = groups.groupBy("dataset_id").agg(
        F.collect_list(F.when(F.col("dimension") != DEFAULT_DIMENSION, F.struct("dimension", "positions"))).alias("_named"),
        F.flatten(F.collect_list(F.when(F.col("dimension") == DEFAULT_DIMENSION, F.col("positions")))).alias("_misc"),
        F.flatten(F.collect_list("positions")).alias("_known"))
    joined = rows.join(bounded_broadcast(layouts.withColumnRenamed("dataset_id", "_dataset")), F.col("dataset_id") == F.col("_dataset"), "left")
    none = F.array().cast("array<int>")
    every = F.when(F.size("cells") > 0, F.sequence(F.lit(0), F.size("cells") - 1)).otherwise(none)
    misc = F.array_sort(F.concat(F.coalesce("_misc", none), F.array_except(every, F.coalesce("_known", none))))
    rest = F.filter(F.array(F.struct(F.lit(DEFAULT_DIMENSION).alias("dimension"), misc.alias("positions"))), lambda g: F.size(g["positions"]) > 0)
    grouped = joined.select("row_id", "dataset_id", "cells", F.explode(F.concat(F.coalesce("_named", F.array().cast("array<struct<dimension: string, positions: array<int>>>")), rest)).alias("_group"))
    return grouped.select("row_id", "dataset_id", "_group.dimension", F.transform("_group.positions", lambda p: F.get("cells", p)).alias("cells"))


def normalized_name(c) -> Column:
    """Each character other than ``a-z``, ``A-Z``, ``0-9``, ``_``, ``\\`` or ``/`` becomes ``_``; then upper-case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(col, r"[^a-zA-Z0-9_\\/]", "_"))


def dedupe_names(df: DataFrame, group: str, position: str, name: str, out: str) -> DataFrame:
    """Within each group, a name equal (ignoring case) to an earlier one gets ``_<position>``.

    The first position of each (group, lower-case name) is a partial aggregation, so a
    name repeated very often is combined map-side before the shuffle; it is then
    joined back (AQE splits a skewed key in that join).
    """
    key = F.lower(F.col(name))
    firsts = (
        df.where(F.col(name).isNotNull())
        .groupBy(F.col(group).alias("_dn_group"), key.alias("_dn_key"))
        .agg(F.min(position).alias("_dn_first"))
    )
    joined = df.join(firsts, (df[group] == firsts["_dn_group"]) & (key == firsts["_dn_key"]), "left")
    renamed = F.when(
        F.col(name).isNotNull() & (F.col(position) != F.col("_dn_first")),
        F.concat(F.col(name), F.lit("_"), F.col(position).cast("string")),
    ).otherwise(F.col(name))
    return joined.withColumn(out, renamed).drop("_dn_group", "_dn_key", "_dn_first")


# ---------------------------------------------------------------------------
# String metrics


def string_metric_pairs(names: DataFrame, terms: DataFrame) -> DataFrame:
    """Every distinct name against every distinct term, with the three metrics.

    The output is |names| x |terms| by definition.  The term side is a bounded
    dictionary that is broadcast after a size check, so the work is linear in the
    number of names and spread over all tasks.
    """
    left = names.select("column_name").where(F.col("column_name").isNotNull()).distinct()
    right = bounded_broadcast(terms.select("term").distinct())
    pairs = left.join(right, how="cross")
    return with_string_metrics(pairs, "column_name", "term")


# Slack when comparing the pruning bound, far below any difference between real scores.
_BOUND_SLACK = 1e-9


def best_metric_candidates(pairs: DataFrame) -> DataFrame:
    """Score ``(column_name, term)`` pairs, computing Jaro-Winkler only where it can matter.

    Jaccard and Levenshtein run in the JVM, as does an upper bound of Jaro-Winkler.
    Jaro-Winkler is at least 0, so a name's best score is at least its best
    Jaccard + Levenshtein part; a pair whose upper bound falls below that can never
    be the name's best term and is dropped before the Python UDF (branch and bound,
    exact).  The kept pairs carry their exact combined ``score``.  Pairs per name are
    bounded by the dictionary size, so the per-name window stays small.
    """
    base = with_jvm_metrics(pairs, "column_name", "term").withColumn(
        "_base", F.col("jaccard") + levenshtein_similarity()
    )
    bounded = base.withColumn("_best_base", F.max("_base").over(Window.partitionBy("column_name")))
    upper = F.col("_base") + jaro_winkler_upper_bound("column_name", "term")
    kept = bounded.where(upper >= F.col("_best_base") - _BOUND_SLACK)
    scored = kept.withColumn("score", jaro_winkler(F.col("column_name"), F.col("term")) + F.col("_base"))
    return scored.drop("_base", "_best_base")


def _best_metric_alignment(scored: DataFrame, catalog: DataFrame, dictionary: DataFrame) -> DataFrame:
    term_dims = bounded_broadcast(dictionary.select("term", "dimension").distinct())
    candidates = scored.join(term_dims, "term")
    best = best_by(
        candidates, "column_name", [-F.round("score", SCORE_DIGITS), F.col("term"), F.col("dimension")],
        ["dimension", "term", "score"],
    )
    columns = distinct_columns(catalog).where(F.col("column_name").isNotNull())
    out = columns.join(best, "column_name")
    return out.select(
        "dataset_id", "position", "column_name", "dimension",
        F.col("term").alias("matched_term"), "score",
    )


#: Terms that the index of the string metrics takes; it is sent to every task.
INDEXED_TERMS = 50_000


def align_string_metrics(catalog: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Best term per column by jaro_winkler + jaccard + (1 - levenshtein / longer length), ties to the smaller term.

    Tasks look names up in an index of the terms, which compares few of them in full.  A
    dictionary too large for that is compared as pairs.
    """
    names = distinct_names(catalog)
    terms = dictionary.select("term").distinct()
    indexed = [row["term"] for row in terms.limit(INDEXED_TERMS + 1).collect()]
    if len(indexed) > INDEXED_TERMS:
        scored = best_metric_candidates(names.join(terms, how="cross"))
    else:
        scored = best_terms(names, indexed) if indexed else names.select("column_name", F.lit("").alias("term"), F.lit(0.0).alias("score")).limit(0)
    return _best_metric_alignment(scored, catalog, dictionary)


def char_trigrams(df: DataFrame, key: str, text: str) -> DataFrame:
    """Distinct ``(key, gram)`` rows for every 3-code-point substring of ``text``."""
    n = F.length(F.col(text))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.substring(F.col(text), i, 3))
    return (
        df.select(key, F.when(n >= 3, grams).alias("_g"))
        .select(key, F.explode("_g").alias("gram"))
        .distinct()
    )


def align_string_metrics_blocked(catalog: DataFrame, dictionary: DataFrame) -> DataFrame:
    """As :func:`align_string_metrics`, comparing a name only with terms that share a
    case-sensitive character 3-gram with it (blocking instead of all pairs)."""
    names = distinct_names(catalog)
    terms = dictionary.select("term").distinct()
    name_grams = char_trigrams(names, "column_name", "column_name")
    term_grams = bounded_broadcast(char_trigrams(terms, "term", "term"))
    candidates = name_grams.join(term_grams, "gram").select("column_name", "term").distinct()
    return _best_metric_alignment(best_metric_candidates(candidates), catalog, dictionary)
