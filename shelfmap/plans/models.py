"""Model jobs: naive Bayes over value lines, forests, k-means, word vectors, column classification."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.functions import text as tx
from shelfmap.operators import models as md
from shelfmap.operators import text as tops
from shelfmap.operators.joins import bounded_broadcast
from shelfmap.operators.relational import random_split as _split
from shelfmap.plans.text import labelled_text
from shelfmap.session import work_path
from shelfmap.sources.catalog import write_folder
from shelfmap.sources.tables import read_table

SEED = 42


def _lines(spark, d):
    return labelled_text(read_table(spark, d, "value_lines"))


def _train(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("label").isNotNull()).select(F.col("line_id").alias("doc"), "label", "text")


def _test(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("split") == "test").select(F.col("line_id").alias("doc"), "text")


def _tokens(lines: DataFrame) -> DataFrame:
    return lines.select("doc", F.explode(tx.value_tokens("text")).alias("token"))


def fit_value_bayes(train: DataFrame) -> md.NaiveBayesModel:
    return md.NaiveBayesModel.fit(train.select("doc", "label"), _tokens(train))


def nb_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    model = fit_value_bayes(_train(lines))
    test = _test(lines)
    return model.predict(test, _tokens(test)).select(F.col("doc").alias("line_id"), "prediction")


def nb_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    train = _train(lines)
    test = _test(lines)
    preds = fit_value_bayes(train).predict(test, _tokens(test))
    return md.category_share(preds, train.select(F.col("label").alias("category")))


def nb_token_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    model = fit_value_bayes(_train(lines))
    votes = md.token_vote(model, _tokens(_test(lines)))
    return votes.select(F.col("doc").alias("line_id"), "category", "share")


def label_index(train: DataFrame) -> DataFrame:
    """Category ids by falling frequency of training lines, ties alphabetical: ``(name, idx)``."""
    return tops.frequency_index(train, "label").select(F.col("label").alias("name"), "idx")


def decode_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    train = _train(lines)
    test = _test(lines)
    index = label_index(train)
    preds = fit_value_bayes(train).predict(test, _tokens(test))
    as_ids = preds.join(
        bounded_broadcast(index.select(F.col("name").alias("prediction"), F.col("idx").alias("prediction_id"))),
        "prediction", "left",
    ).select("doc", "prediction_id")
    decoded = md.decode_ids(as_ids, index, "prediction_id", "prediction")
    return decoded.select(F.col("doc").alias("line_id"), "prediction_id", "prediction")


def holdout_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    train_all = _train(_lines(spark, tables_dir))
    split = _split(train_all, [0.7, 0.3], SEED, ["doc"], ["train", "test"])
    fit_part = split.where(F.col("set") == "train")
    held = split.where(F.col("set") == "test")
    preds = fit_value_bayes(fit_part).predict(held.select("doc"), _tokens(held))
    return md.holdout_error(preds.join(held.select("doc", "label"), "doc"))


def model_reload_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save to a folder, load the copy back and score the test lines with it."""
    lines = _lines(spark, tables_dir)
    path = work_path(spark, "value_bayes_model")
    fit_value_bayes(_train(lines)).save(path)
    copy = md.NaiveBayesModel.load(spark, path)
    test = _test(lines)
    return copy.predict(test, _tokens(test)).select(F.col("doc").alias("line_id"), "prediction")


# ---------------------------------------------------------------------------
# Forest over multi-hot value lines


def _value_sets(lines: DataFrame) -> DataFrame:
    values = F.array_distinct(F.filter(F.split("text", ","), lambda v: v != ""))
    return lines.withColumn("values", F.coalesce(values, F.array().cast("array<string>")))


def forest_pipeline(num_trees: int = 80, depth: int = 4, bins: int = 32, width: int = 1 << 12) -> Pipeline:
    """Multi-hot values (all of them, hashed to ``width`` features) -> label index -> Gini random forest -> decoded label."""
    hashed = HashingTF(inputCol="values", outputCol="features", binary=True, numFeatures=width)
    si = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="frequencyDesc")
    rf = RandomForestClassifier(featuresCol="features", labelCol="label_idx", numTrees=num_trees, maxDepth=depth,
                                maxBins=bins, impurity="gini", featureSubsetStrategy="auto", seed=SEED)
    return Pipeline(stages=[hashed, si, rf])


def fit_forest(train: DataFrame, **kw) -> PipelineModel:
    pipe = forest_pipeline(**kw)
    model = pipe.fit(train)
    labels = model.stages[1].labels
    return PipelineModel(stages=[*model.stages, IndexToString(inputCol="prediction", outputCol="predicted_label",
                                                              labels=labels)])


def forest_description(model: PipelineModel) -> str:
    """The printable form of the fitted forest."""
    return model.stages[2].toDebugString


def write_text(spark: SparkSession, text: str, label: str) -> str:
    """Write a driver-side text (a model description) as one text file; returns the folder."""
    path = work_path(spark, label)
    spark.createDataFrame([(line,) for line in text.splitlines()], "value string").coalesce(1).write.text(path)
    return path


def rf_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _value_sets(_lines(spark, tables_dir))
    train = lines.where(F.col("label").isNotNull()).persist()
    model = fit_forest(md.dealt_examples(train, "line_id"))
    train.unpersist()
    write_text(spark, forest_description(model), "forest_model_text")
    # Without a label column the fitted label indexer passes the rows through.
    test = lines.where(F.col("split") == "test").drop("label")
    scored = model.transform(test)
    return scored.select("line_id", F.col("predicted_label").alias("prediction"),
                         F.array_max(vector_to_array("probability")).alias("confidence"))


# ---------------------------------------------------------------------------
# Clustering and word vectors


def kmeans_text(spark: SparkSession, tables_dir: str, k: int = 3, max_iter: int = 30) -> DataFrame:
    """Cluster module names on character bigrams hashed to 3 features; assign every name."""
    modules = read_table(spark, tables_dir, "gt_modules").select(
        "nc_moduleid", "ac_module_name", tops.char_ngrams(F.col("ac_module_name"), 2).alias("bigrams")
    )
    feats = HashingTF(inputCol="bigrams", outputCol="features", numFeatures=3).transform(modules)
    split = _split(feats, [0.7, 0.3], SEED, ["nc_moduleid"], ["train", "new"])
    model = KMeans(k=k, maxIter=max_iter, seed=SEED, featuresCol="features").fit(split.where(F.col("set") == "train"))
    return model.transform(split).select("nc_moduleid", "ac_module_name", "set", F.col("prediction").alias("cluster"))


def description_token_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus tokens of each description as an ordered array."""
    from shelfmap.plans.text import tokenize_corpus

    rows = tokenize_corpus(spark, tables_dir)
    return rows.groupBy("f_nan_key").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "token"))), lambda s: s["token"]).alias("tokens")
    )


def fit_word_vectors(docs: DataFrame, column: str, size: int = 3, min_count: int = 0) -> DataFrame:
    """Learn word vectors from an array column, trained in as many partitions as the cluster has cores."""
    model = Word2Vec(vectorSize=size, minCount=min_count, seed=SEED, inputCol=column, outputCol="_vector",
                     numPartitions=docs.sparkSession.sparkContext.defaultParallelism).fit(docs)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def value_synonyms(spark: SparkSession, tables_dir: str, column: str = "line", size: int = 50, min_count: int = 2,
                   probe: str | None = None, k: int = 40) -> DataFrame:
    """The ``k`` values used most like ``probe``, by word vectors learned from comma-separated value lines.

    The model is saved and the loaded copy answers.  A line's category before ``;`` is no value.
    Without a probe, the most frequent value is taken.
    """
    lines = labelled_text(read_table(spark, tables_dir, "value_lines").withColumn("line", F.col(column)))
    values = write_folder(spark, _value_sets(lines.select("line_id", "text")).where(F.size("values") > 0).select("line_id", "values"), "value_lists")
    path = work_path(spark, "value_vectors")
    Word2Vec(vectorSize=size, minCount=min_count, seed=SEED, inputCol="values", outputCol="_vector").fit(values).save(path)
    vectors = Word2VecModel.load(path).getVectors().select("word", vector_to_array("vector").alias("vector"))
    counts = values.select(F.explode("values").alias("probe")).groupBy("probe").count()
    chosen = counts.orderBy(F.desc("count"), "probe").limit(1) if probe is None else counts.where(F.col("probe") == probe)
    return md.nearest_words(vectors, chosen.select("probe"), k)


def word2vec_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_word_vectors(description_token_lists(spark, tables_dir), "tokens")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the naive Bayes jobs.

_STOPS = "[" + ", ".join(f"'{w}'" for w in tx.VALUE_STOP_WORDS) + "]"
_TOK = (f"list_filter(string_split(lower({{c}}), ','), lambda x: length(x) >= 2 AND NOT regexp_matches(x, '[0-9]') "
        f"AND NOT list_contains({_STOPS}, x))")

_NB_SCORES = f"""
WITH tr AS (SELECT line_id, split_part(line, ';', 1) AS label, substr(line, strpos(line, ';') + 1) AS text
            FROM value_lines WHERE split = 'train' AND strpos(line, ';') > 0),
trt AS (SELECT line_id, label, unnest({_TOK.format(c="text")}) AS token FROM tr),
vv AS (SELECT count(DISTINCT token) AS v FROM trt),
cls AS (SELECT label, count(*) AS n_c FROM tr GROUP BY label),
nn AS (SELECT sum(n_c) AS n, count(*) AS k FROM cls),
tot AS (SELECT label, count(*) AS total FROM trt GROUP BY label),
cnt AS (SELECT token, label, count(*) AS c FROM trt GROUP BY ALL),
te AS (SELECT line_id, line FROM value_lines WHERE split = 'test'),
tev AS (SELECT line_id, token FROM (SELECT line_id, unnest({_TOK.format(c="line")}) AS token FROM te)
        WHERE token IN (SELECT token FROM cnt)),
sc AS (
  SELECT t.line_id, k.label,
         ln((k.n_c + 1.0) / (nn.n + nn.k))
         + coalesce(sum(CASE WHEN tev.token IS NOT NULL
                           THEN ln((coalesce(c.c, 0) + 1.0) / (coalesce(tot.total, 0) + vv.v)) END), 0) AS score
  FROM te t CROSS JOIN cls k CROSS JOIN nn CROSS JOIN vv
  LEFT JOIN tev ON tev.line_id = t.line_id
  LEFT JOIN cnt c ON c.token = tev.token AND c.label = k.label
  LEFT JOIN tot ON tot.label = k.label
  GROUP BY t.line_id, k.label, k.n_c, nn.n, nn.k
),
pred AS (SELECT line_id, label AS prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY score DESC, label) AS rn FROM sc) WHERE rn = 1)
"""

NB_CLASSIFY_SQL = _NB_SCORES + "SELECT line_id, prediction FROM pred"

NB_CATEGORY_SHARE_SQL = _NB_SCORES + """
SELECT cls.label AS category,
       coalesce((SELECT count(*) FROM pred WHERE pred.prediction = cls.label), 0) * 1.0
         / (SELECT count(*) FROM pred) AS share
FROM cls
"""

DECODE_PREDICTIONS_SQL = _NB_SCORES + """,
idx AS (SELECT label, CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS DOUBLE) AS idx
        FROM tr GROUP BY label)
SELECT line_id, idx.idx AS prediction_id, prediction FROM pred JOIN idx ON pred.prediction = idx.label
"""


def word2vec_synonyms(spark: SparkSession, tables_dir: str, k: int = 10, n_probes: int = 100) -> DataFrame:
    """The k nearest description words of the ``n_probes`` most frequent ones by learned word vectors."""
    docs = description_token_lists(spark, tables_dir)
    counts = docs.select(F.explode("tokens").alias("probe")).groupBy("probe").count()
    probes = counts.orderBy(F.desc("count"), "probe").limit(n_probes).select("probe")
    return md.nearest_words(fit_word_vectors(docs, "tokens"), probes, k)
