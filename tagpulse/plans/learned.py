"""Sentiment from a trained model instead of the word lists.

There are no hand-labelled tweets, so the word-list labels of archived tweets
serve as training targets (distant supervision). A fixed hash of the tweet id
holds out one tweet in five. The model learns from a bounded sample of the rest
with Spark ML (tokens, hashed term counts, multinomial logistic regression), then
labels every tweet. Agreement with the word lists on held-out tweets measures how
well it learned them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.lexicon import sentiment_tokens, sentiment_value
from tagpulse.operators.dedupe import first_copies
from tagpulse.sources.tables import read_table

HOLD_OUT_BUCKETS = 5
TRAINING_ROWS = 50_000
LABELS = ["negative", "neutral", "positive"]  # class index = sentiment value + 1


def labelled_tweets(archive: DataFrame) -> DataFrame:
    """Every archived copy with its tokens, word-list class and held-out flag."""
    return archive.select(
        "tweet_id", "kafka_offset", "kafka_partition", sentiment_tokens("text").alias("tokens"),
        (sentiment_value("text") + 1).cast("double").alias("label"),
        (F.pmod(F.xxhash64("tweet_id"), F.lit(HOLD_OUT_BUCKETS)) == 0).alias("held_out"))


def training_sample(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """At most ``max_rows`` copies that are not held out, chosen by a hash of the tweet id."""
    draw = F.xxhash64(F.lit("sample"), F.col("tweet_id"))
    rows = labelled.where(~F.col("held_out")).orderBy(draw, "kafka_offset", "kafka_partition").limit(max_rows)
    return first_copies(rows)


def sentiment_pipeline(num_features: int = 1 << 16) -> Pipeline:
    """Hashed token counts, logistic regression."""
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=40, regParam=1e-4),
    ])


def predict(labelled: DataFrame) -> DataFrame:
    """Fit on the training sample and label the first copy of every tweet.

    Copies are scored before they are deduplicated, so texts are never shuffled.
    """
    model = sentiment_pipeline().fit(training_sample(labelled))
    names = F.array(*[F.lit(x) for x in LABELS])
    scored = model.transform(labelled).select(
        "tweet_id", "kafka_offset", "kafka_partition", "label", "held_out", F.col("prediction").cast("int").alias("class"),
        F.array_max(vector_to_array("probability")).alias("confidence"))
    return first_copies(scored).select(
        "tweet_id", F.element_at(names, F.col("class") + 1).alias("sentiment"), (F.col("class") - 1).alias("sentiment_value"),
        "confidence", F.element_at(names, F.col("label").cast("int") + 1).alias("word_list_sentiment"), "held_out")


def learned_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A model-predicted sentiment for every deduplicated archived tweet."""
    return predict(labelled_tweets(read_table(spark, tables_dir, "tweet_archive")))


def held_out_accuracy(predictions: DataFrame) -> float:
    """Share of held-out tweets where the model agrees with the word lists."""
    row = (predictions.where("held_out")
           .agg(F.avg((F.col("sentiment") == F.col("word_list_sentiment")).cast("double"))).first())
    return float(row[0]) if row and row[0] is not None else float("nan")
