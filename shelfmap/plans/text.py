"""Text jobs over item descriptions, module names, value lines and the dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.functions import text as tx
from shelfmap.operators import alignment as al
from shelfmap.operators import text as ops
from shelfmap.operators.joins import bounded_broadcast
from shelfmap.operators.spelling import spell_correct as _spell
from shelfmap.session import work_path
from shelfmap.sources.catalog import write_folder
from shelfmap.sources.tables import read_table


def _items(spark, d):
    return read_table(spark, d, "nan_items").where(F.col("ac_description").isNotNull())


def _value_lines(spark, d):
    return read_table(spark, d, "value_lines")


def labelled_text(lines: DataFrame) -> DataFrame:
    """Split value lines into ``label`` (train lines with a ``;`` only) and value ``text``.

    Train lines: the text is after the first ``;`` (the whole line if there is none);
    test lines: the whole line.
    """
    has_sep = F.instr("line", ";") > 0
    is_train = F.col("split") == "train"
    label = F.when(is_train & has_sep, F.substring_index("line", ";", 1))
    text = F.when(is_train & has_sep, F.expr("substr(line, instr(line, ';') + 1)")).otherwise(F.col("line"))
    return lines.select("line_id", "split", label.alias("label"), text.alias("text"))


# ---------------------------------------------------------------------------
# Tokenisers


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.token_rows(_items(spark, tables_dir), "f_nan_key", tx.word_tokens("ac_description"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.token_counts(tokenize_words(spark, tables_dir))


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.token_rows(_items(spark, tables_dir), "f_nan_key", tx.whitespace_tokens("ac_description"))


def _corpus_rows(spark, tables_dir):
    return ops.token_rows(_items(spark, tables_dir), "f_nan_key", tx.corpus_tokens_raw("ac_description"))


def tokenize_corpus(spark: SparkSession, tables_dir: str, min_count: int = 2) -> DataFrame:
    return ops.drop_rare_tokens(_corpus_rows(spark, tables_dir), "f_nan_key", min_count)


def token_frequencies(spark: SparkSession, tables_dir: str, min_count: int = 2) -> DataFrame:
    return ops.token_counts(_corpus_rows(spark, tables_dir)).where(F.col("n") >= min_count)


def tokenize_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = labelled_text(_value_lines(spark, tables_dir))
    return ops.token_rows(lines, "line_id", tx.value_tokens("text"))


def tokenize_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = read_table(spark, tables_dir, "dimension_terms").where(F.col("line_no") != 1)
    return ops.token_rows(terms, "line_no", tx.dictionary_tokens("term"))


def word_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = _items(spark, tables_dir).select("f_nan_key", tx.whitespace_tokens("ac_description").alias("_toks"))
    return ops.token_rows(items, "f_nan_key", ops.word_ngrams(F.col("_toks"), 2))


def char_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    modules = read_table(spark, tables_dir, "gt_modules")
    return ops.token_rows(modules, "nc_moduleid", ops.char_ngrams(F.col("ac_module_name"), 2), "ngram")


def hashing_tf(spark: SparkSession, tables_dir: str, num_features: int = 1 << 18) -> DataFrame:
    rows = tokenize_whitespace(spark, tables_dir).where(F.col("token") != "")
    return ops.hashed_term_counts(rows, "f_nan_key", num_features)


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = _items(spark, tables_dir)
    n_docs = items.count()
    rows = ops.token_rows(items, "f_nan_key", tx.whitespace_tokens("ac_description")).where(F.col("token") != "")
    return ops.tf_idf(rows, "f_nan_key", n_docs)


def string_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    modules = read_table(spark, tables_dir, "gt_modules")
    return ops.frequency_index(modules, "ac_category").select(F.col("ac_category").alias("category"), "idx")


# ---------------------------------------------------------------------------
# Value lines


def split_labeled_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``category;text`` to two columns; anything after a second ``;`` is dropped."""
    lines = _value_lines(spark, tables_dir).where(F.col("split") == "train")
    has_sep = F.instr("line", ";") > 0
    return lines.select(
        "line_id",
        F.substring_index("line", ";", 1).alias("category"),
        F.when(has_sep, F.split_part("line", F.lit(";"), F.lit(2))).otherwise(
            F.when(F.col("line").isNotNull(), F.lit(""))
        ).alias("text"),
    )


def group_document_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _value_lines(spark, tables_dir).where(F.col("split") == "train")
    counts = lines.groupBy(F.substring_index("line", ";", 1).alias("category")).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("category").asc())


def _train_values(lines: DataFrame) -> DataFrame:
    """``(line_id, label, value)`` for each comma-separated value (untrimmed, empties dropped)."""
    return lines.select("line_id", "label", F.explode(F.split("text", ",")).alias("value")).where(F.col("value") != "")


def multi_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = labelled_text(_value_lines(spark, tables_dir))
    values = _train_values(lines)
    vocabulary = ops.sorted_vocabulary(values.where(F.col("label").isNotNull()))
    ids = ops.multi_hot_ids(values, "line_id", vocabulary)
    out = lines.select("line_id", "label").join(ids, "line_id", "left")
    return out.select("line_id", "label", F.coalesce("ids", F.array().cast("array<bigint>")).alias("ids"))


def transpose_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form bag of values of the item master's text columns, with counts."""
    items = read_table(spark, tables_dir, "nan_items")
    cols = ["ac_ean", "ac_brand", "ac_description"]
    cells = items.select(
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(c).alias("value"))
            for i, c in enumerate(cols)
        ]))
    ).where(F.col("value").isNotNull())
    return cells.groupBy("position", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def load_or_build_vocabulary(spark: SparkSession, path: str, values: DataFrame) -> DataFrame:
    """Reload the stored vocabulary at ``path``; build it from ``values`` and store it if absent."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        ops.sorted_vocabulary(values).write.parquet(path)
    return spark.read.parquet(path)


def value_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = read_table(spark, tables_dir, "column_catalog")
    values = catalog.select(F.col("column_name").alias("value")).unionByName(
        catalog.select(F.col("data_type").alias("value"))
    )
    path = work_path(spark, "value_vocabulary")
    load_or_build_vocabulary(spark, path, values)  # training mode: builds and stores
    return load_or_build_vocabulary(spark, path, values)  # scoring mode: reloads


def group_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = read_table(spark, tables_dir, "dimension_terms").where(F.col("line_no") != 1)
    return terms.groupBy("dimension").agg(F.array_join(F.array_sort(F.collect_list("term")), "|").alias("terms"))


def reverse_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = read_table(spark, tables_dir, "dimension_terms").where(F.col("line_no") != 1)
    first = al.best_by(terms, "dimension", [F.col("line_no")], ["term", "line_no"])
    return first.select("dimension", F.col("term").alias("first_term"), "line_no")


# ---------------------------------------------------------------------------
# Spelling


def _dictionary_word_counts(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.explode(tx.dictionary_tokens(col)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("freq")
    )


def dictionary_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store word counts from the catalog names, then merge the dictionary terms' counts,
    which replace stored counts for the same word."""
    first = _dictionary_word_counts(read_table(spark, tables_dir, "column_catalog"), "column_name")
    stored = write_folder(spark, first, "spelling_dictionary")
    terms = read_table(spark, tables_dir, "dimension_terms").where(F.col("line_no") != 1)
    second = _dictionary_word_counts(terms, "term").withColumnRenamed("freq", "_new")
    merged = stored.join(second, "word", "full").select("word", F.coalesce("_new", "freq").alias("freq"))
    return write_folder(spark, merged, "spelling_dictionary")


def spell_correct(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = read_table(spark, tables_dir, "dimension_terms").where(F.col("line_no") != 1)
    freqs = _dictionary_word_counts(terms, "term")
    catalog = read_table(spark, tables_dir, "column_catalog")
    words = catalog.select(F.explode(tx.dictionary_tokens("column_name")).alias("word"))
    return _spell(words, freqs)


def recommend_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case each name, spell-correct its tokens against the dictionary's token
    counts, align the corrected name by cosine; confidence is 100 x the cosine."""
    catalog = read_table(spark, tables_dir, "column_catalog")
    dictionary = al.clean_dictionary(read_table(spark, tables_dir, "dimension_terms"))
    freqs = dictionary.select(F.explode(tx.name_tokens("term")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("freq")
    )
    names = al.distinct_names(catalog)
    name_tok = names.select("column_name", F.posexplode(tx.name_tokens("column_name")).alias("pos", "word"))
    fixes = _spell(name_tok.select("word"), freqs)
    corrected = (
        name_tok.join(fixes, "word", "left")
        .groupBy("column_name")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "corrected"))),
                                      lambda s: s["corrected"]), " ").alias("corrected_name"))
    )
    # One row per distinct name; it feeds both the alignment and the final join, so it
    # is written once to the shared folder instead of redoing the spelling work per branch.
    named = write_folder(spark, names.join(corrected, "column_name", "left").select(
        "column_name", F.coalesce("corrected_name", F.lit("")).alias("corrected_name")
    ), "corrected_names")
    pairs = al.token_cosine_pairs(named.select(F.col("corrected_name").alias("column_name")).distinct(), dictionary)
    best = al.best_cosine_terms(pairs, dictionary).withColumnRenamed("column_name", "corrected_name")
    columns = al.distinct_columns(catalog)
    out = columns.join(named, "column_name", "left").join(best, "corrected_name", "left")
    return out.select(
        "dataset_id", "position", "column_name",
        F.coalesce("corrected_name", F.lit("")).alias("corrected_name"),
        F.coalesce("dimension", F.lit(al.DEFAULT_DIMENSION)).alias("dimension"),
        F.col("term").alias("matched_term"),
        (F.coalesce("score", F.lit(0.0)) * 100).alias("confidence"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables as views.

_VALUE_STOPS = "[" + ", ".join(f"'{w}'" for w in tx.VALUE_STOP_WORDS) + "]"
_CORPUS_STOPS = "[" + ", ".join(f"'{w}'" for w in tx.CORPUS_STOP_WORDS) + "]"


def _positions(key: str, lists_sql: str, out: str = "token") -> str:
    return (f"SELECT {key}, CAST(generate_subscripts(lst, 1) - 1 AS INTEGER) AS position, unnest(lst) AS {out} "
            f"FROM ({lists_sql})")


_WORDS_LISTS = r"""
SELECT f_nan_key, list_filter(string_split_regex(regexp_replace(lower(ac_description), '[^a-z0-9\s\x0B,]', '', 'g'),
                                                  '[\s\x0B,]'), lambda x: x <> '') AS lst
FROM nan_items WHERE ac_description IS NOT NULL
"""
TOKENIZE_WORDS_SQL = _positions("f_nan_key", _WORDS_LISTS)
WORD_COUNT_SQL = f"SELECT token, count(*) AS n FROM ({TOKENIZE_WORDS_SQL}) GROUP BY token"

_VALUE_TEXT = """
SELECT line_id, CASE WHEN split = 'train' AND strpos(line, ';') > 0 THEN substr(line, strpos(line, ';') + 1)
                     ELSE line END AS text
FROM value_lines
"""
TOKENIZE_VALUES_SQL = _positions("line_id", f"""
SELECT line_id, list_filter(string_split(lower(text), ','),
       lambda x: length(x) >= 2 AND NOT regexp_matches(x, '[0-9]') AND NOT list_contains({_VALUE_STOPS}, x)) AS lst
FROM ({_VALUE_TEXT}) WHERE text IS NOT NULL
""")

TOKENIZE_DICTIONARY_SQL = _positions("line_no", rf"""
SELECT line_no, list_filter(list_transform(string_split(term, ', '),
                                           lambda x: regexp_replace(lower(x), '[,.\\"\-#$%&*()\[\]{{}}]', '', 'g')),
       lambda x: length(x) >= 2 AND NOT regexp_matches(x, '[0-9]') AND NOT list_contains({_VALUE_STOPS}, x)) AS lst
FROM dimension_terms WHERE line_no <> 1
""")

_CORPUS_RAW = _positions("f_nan_key", f"""
SELECT f_nan_key, list_filter(list_transform(string_split_regex(ac_description, '[^A-Za-z0-9_]+'), lambda x: lower(x)),
       lambda x: length(x) >= 2 AND NOT regexp_matches(x, '[0-9]') AND NOT list_contains({_CORPUS_STOPS}, x)) AS lst
FROM nan_items WHERE ac_description IS NOT NULL
""")
TOKEN_FREQUENCIES_SQL = f"SELECT token, count(*) AS n FROM ({_CORPUS_RAW}) GROUP BY token HAVING count(*) >= 2"
TOKENIZE_CORPUS_SQL = f"""
SELECT f_nan_key, CAST(row_number() OVER (PARTITION BY f_nan_key ORDER BY position) - 1 AS INTEGER) AS position, token
FROM ({_CORPUS_RAW}) WHERE token IN (SELECT token FROM ({TOKEN_FREQUENCIES_SQL}))
"""

CHAR_NGRAMS_SQL = """
SELECT nc_moduleid, CAST(i AS INTEGER) AS position,
       CASE WHEN length(ac_module_name) = 1 THEN ac_module_name ELSE substr(ac_module_name, i + 1, 2) END AS ngram
FROM gt_modules, range(0, greatest(length(ac_module_name) - 1, CASE WHEN length(ac_module_name) = 1 THEN 1 ELSE 0 END)) t(i)
"""

SPLIT_LABELED_TEXT_SQL = """
SELECT line_id, split_part(line, ';', 1) AS category,
       CASE WHEN strpos(line, ';') > 0 THEN split_part(line, ';', 2) WHEN line IS NOT NULL THEN '' END AS text
FROM value_lines WHERE split = 'train'
"""

GROUP_DOCUMENT_COUNTS_SQL = """
SELECT split_part(line, ';', 1) AS category, count(*) AS n FROM value_lines WHERE split = 'train' GROUP BY 1
"""

GROUP_CONCAT_SQL = """
SELECT dimension, array_to_string(list_sort(list(term)), '|') AS terms
FROM dimension_terms WHERE line_no <> 1 GROUP BY dimension
"""

REVERSE_LOOKUP_SQL = """
SELECT dimension, arg_min(term, line_no) AS first_term, min(line_no) AS line_no
FROM dimension_terms WHERE line_no <> 1 GROUP BY dimension
"""

TRANSPOSE_COLUMNS_SQL = """
SELECT position, column_name, value, count(*) AS n FROM (
  SELECT 0 AS position, 'ac_ean' AS column_name, ac_ean AS value FROM nan_items
  UNION ALL SELECT 1, 'ac_brand', ac_brand FROM nan_items
  UNION ALL SELECT 2, 'ac_description', ac_description FROM nan_items
) WHERE value IS NOT NULL GROUP BY ALL
"""

VALUE_VOCABULARY_SQL = """
SELECT value, row_number() OVER (ORDER BY value) - 1 AS id FROM (
  SELECT column_name AS value FROM column_catalog UNION SELECT data_type FROM column_catalog
) WHERE value IS NOT NULL
"""

_LABELLED = """
SELECT line_id,
       CASE WHEN split = 'train' AND strpos(line, ';') > 0 THEN split_part(line, ';', 1) END AS label,
       CASE WHEN split = 'train' AND strpos(line, ';') > 0 THEN substr(line, strpos(line, ';') + 1) ELSE line END AS text
FROM value_lines
"""
MULTI_HOT_ENCODE_SQL = f"""
WITH l AS ({_LABELLED}),
v AS (SELECT line_id, label, unnest(string_split(text, ',')) AS value FROM l WHERE text IS NOT NULL),
vocab AS (SELECT value, row_number() OVER (ORDER BY value) - 1 AS id
          FROM (SELECT DISTINCT value FROM v WHERE label IS NOT NULL AND value <> '')),
ids AS (SELECT line_id, list_sort(list(DISTINCT id)) AS ids FROM v JOIN vocab USING (value) GROUP BY line_id)
SELECT l.line_id, l.label, coalesce(ids.ids, []) AS ids FROM l LEFT JOIN ids USING (line_id)
"""

STRING_INDEX_SQL = """
SELECT ac_category AS category, CAST(row_number() OVER (ORDER BY count(*) DESC, ac_category) - 1 AS DOUBLE) AS idx
FROM gt_modules WHERE ac_category IS NOT NULL GROUP BY ac_category
"""

_WS_LISTS = r"""
SELECT f_nan_key,
       CASE WHEN ac_description = '' THEN [''] WHEN regexp_replace(lower(ac_description), '[\s\x0B]+$', '') = '' THEN []
            ELSE string_split_regex(regexp_replace(lower(ac_description), '[\s\x0B]+$', ''), '[\s\x0B]') END AS lst
FROM nan_items WHERE ac_description IS NOT NULL
"""
TOKENIZE_WHITESPACE_SQL = _positions("f_nan_key", _WS_LISTS)

WORD_NGRAMS_SQL = f"""
SELECT f_nan_key, CAST(i AS INTEGER) AS position, lst[i + 1] || ' ' || lst[i + 2] AS token
FROM ({_WS_LISTS}), range(0, greatest(len(lst) - 1, 0)) t(i)
"""

TF_IDF_SQL = f"""
WITH rows AS (SELECT * FROM ({TOKENIZE_WHITESPACE_SQL}) WHERE token <> ''),
n AS (SELECT count(*) AS n FROM nan_items WHERE ac_description IS NOT NULL),
tf AS (SELECT f_nan_key, token, count(*) AS tf FROM rows GROUP BY ALL),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY token)
SELECT f_nan_key, token, tf * ln((n.n + 1.0) / (df + 1.0)) AS weight FROM tf JOIN df USING (token), n
"""

_DICT_WORDS = r"""
SELECT w AS word, count(*) AS freq FROM (
  SELECT unnest(list_filter(list_transform(string_split({col}, ', '),
                                           lambda x: regexp_replace(lower(x), '[,.\\"\-#$%&*()\[\]{{}}]', '', 'g')),
         lambda x: length(x) >= 2 AND NOT regexp_matches(x, '[0-9]') AND NOT list_contains({stops}, x))) AS w
  FROM {table} {where}
) GROUP BY w
"""
DICTIONARY_LOAD_SQL = f"""
WITH a AS ({_DICT_WORDS.format(col="column_name", stops=_VALUE_STOPS, table="column_catalog", where="")}),
b AS ({_DICT_WORDS.format(col="term", stops=_VALUE_STOPS, table="dimension_terms", where="WHERE line_no <> 1")})
SELECT coalesce(b.word, a.word) AS word, coalesce(b.freq, a.freq) AS freq FROM a FULL JOIN b ON a.word = b.word
"""
