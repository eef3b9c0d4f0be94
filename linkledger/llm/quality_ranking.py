"""Quality classifier learned from comparisons of documents.

Labelled documents are paired at random, one good and one bad each. A
Bradley-Terry model gives every document a score such that the difference of two
scores is the log-odds of the first being the better one: logistic regression
without intercept on differences of features. A quantile of the scores of the
labelled documents then parts good from bad.

Features describe the form of a text, not its subject or language: which shapes
its words have (``THE!!`` is ``A!``, ``word`` is ``a``), how varied they are, how
often one repeats the one before it, and how long they are.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from linkledger.llm.storage import kept
from linkledger.llm.tokens import SPACES
from linkledger.sources.tables import read_table

SHAPES = 256              # hashed word shapes
OPPONENTS = 8             # comparisons per labelled document, on average


def held_out(id_col: str = "doc_id") -> Column:
    """Rows whose labels are kept for measuring: a third, by their id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def form_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``features``, a vector that describes the form of each text. Null and
    empty texts have all zeros."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    shape = text
    for run, sign in ((r"\p{Lu}+", "A"), (r"[\p{L}&&[^A]]+", "a"), (r"\p{N}+", "0"),
                      (r"([^\p{L}\p{N}\s])\1+", "$1")):
        shape = F.regexp_replace(shape, run, sign)
    words = F.array_remove(F.split(text, SPACES), "")
    counted = (docs.withColumn("_shapes", F.array_remove(F.split(shape, SPACES), ""))
               .withColumn("_words", words).withColumn("_n", F.greatest(F.size("_words"), F.lit(1)))
               .withColumn("_varied", F.size(F.array_distinct("_words")) / F.col("_n"))
               .withColumn("_stutter", F.size(F.filter(
                   "_words", lambda w, i: (i > 0) & (w == F.get("_words", i - 1)))) / F.col("_n"))
               .withColumn("_length", F.log1p(F.size("_words")))
               .withColumn("_width", F.least(F.length(text) / F.col("_n"), F.lit(50.0)) / 10))
    steps = [HashingTF(numFeatures=SHAPES, inputCol="_shapes", outputCol="_counts"),
             Normalizer(p=1.0, inputCol="_counts", outputCol="_shares"),
             VectorAssembler(inputCols=["_shares", "_varied", "_stutter", "_length", "_width"],
                             outputCol="features")]
    return PipelineModel(steps).transform(counted).select(*docs.columns, "features")


def comparisons(labelled: DataFrame, opponents: int = OPPONENTS) -> DataFrame:
    """Random pairs of a good and a bad document as one difference each:
    ``label`` tells whether the good one comes first.

    ``labelled`` has ``doc_id``, ``quality`` and ``features``. Both kinds are dealt
    into the same slots by hash and meet there, so pairs grow with the documents,
    not with their square.
    """
    good, bad = (labelled.filter(F.col("quality") == q).select("doc_id", vector_to_array("features").alias("v"))
                 for q in (1, 0))
    slots = max(1, min(good.count(), bad.count()))
    rounds = F.explode(F.sequence(F.lit(1), F.lit(opponents)))
    dealt = lambda side, name: side.withColumn("round", rounds).select(
        "round", F.pmod(F.xxhash64("doc_id", "round", F.lit(name)), F.lit(slots)).alias("slot"),
        F.col("v").alias(name))
    first = F.pmod(F.xxhash64("round", "slot"), F.lit(2))
    apart = F.zip_with("good", "bad", lambda a, b: F.when(first == 1, a - b).otherwise(b - a))
    return (dealt(good, "good").join(dealt(bad, "bad"), ["round", "slot"])
            .select(first.cast("double").alias("label"), array_to_vector(apart).alias("features")))


def fit_ranking(labelled: DataFrame, opponents: int = OPPONENTS,
                regularisation: float = 1e-3) -> tuple[LogisticRegressionModel, float]:
    """The model, and the score that parts good from bad: as many labelled
    documents lie below it as are labelled bad."""
    pairs = kept(comparisons(labelled, opponents), "comparisons")
    model = LogisticRegression(fitIntercept=False, regParam=regularisation).fit(pairs)
    scored = kept(model.transform(labelled).select("quality", margin().alias("margin")), "margins")
    n, bad = scored.agg(F.count("*"), F.count(F.when(F.col("quality") == 0, 1))).first()
    return model, value_at(scored, "margin", min(max(bad - 0.5, 0.0), n - 1.0), n)


def value_at(df: DataFrame, col: str, place: float, n: int) -> float:
    """The value at ``place``, from 0, among the ``n`` of ``col`` in order; between
    two places, the value between theirs. A sketch of all values leaves only the few
    near that place to be put in order in one task."""
    reach = max(4 / n, 0.001)         # the sketch is out by 0.0001 at most
    shares = [min(max(place / n + side, 0.0), 1.0) for side in (-reach, reach)]
    low, high = df.agg(F.percentile_approx(col, shares, 10_000)).first()[0]
    below, near = df.agg(F.count_if(F.col(col) < low), F.count_if(F.col(col).between(low, high))).first()
    level = min(max((place - below) / max(near - 1, 1), 0.0), 1.0)
    return df.where(F.col(col).between(low, high)).agg(F.percentile(col, F.lit(level))).first()[0]


def margin() -> Column:
    return F.get(vector_to_array("rawPrediction"), F.lit(1))


def rank_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document's quality: ``doc_id, held_out, score, predicted``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are ignored).
    The model is fitted on every labelled document that isn't held out, and scores
    all. ``score`` is the probability of being better than a document on the border,
    ``predicted`` is 1 from one half up. Null and empty texts are scored alike; null ids and repeated
    rows give a row each. Without labels of both kinds there is nothing to
    compare: all scores are then 1, 0 or, without any label, 0.5.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int"))
              .filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    # The labels meet the features, which are far smaller than the texts.
    featured = kept(form_features(texts).drop("text"), "features")
    labelled = kept(featured.join(chosen, "doc_id"), "labelled")
    kinds = {r.quality for r in labelled.select("quality").distinct().collect()}
    if len(kinds) == 2:
        model, border = fit_ranking(labelled)
        scored = model.transform(featured).withColumn(
            "score", 1 / (1 + F.exp(border - margin())))
    else:
        scored = featured.withColumn("score", F.lit(float(kinds.pop()) if kinds else 0.5))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_ranking_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from ``labels``."""
    return rank_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
