"""Learned models over comments, trained and applied with Spark ML.

Features are built by Spark ML transformers from the normalized body tokens
(the same tokenizer as every word report) plus a few numeric columns.  Both
training and scoring are distributed; the only data that reaches the driver
is the classifier itself: its words and their weights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.functions.text import token_array
from threadscope.operators.grouping import require_columns

ALL_WORDS = 2**31 - 1  # no limit on the vocabulary


def held_out(id_col: str = "id"):
    """Rows kept out of training: ids ending in a decimal digit."""
    return F.substring(F.col(id_col), -1, 1).rlike("^[0-9]$")


def controversy_features(df: DataFrame) -> DataFrame:
    """``id``, ``label``, the distinct body tokens and vote features of
    comments with an id, body and controversiality."""
    require_columns(df, "id", "body", "controversiality", "score", "ups", "downs", "gilded")
    kept = df.filter(F.col("id").isNotNull() & F.col("body").isNotNull()
                     & F.col("controversiality").isNotNull())
    downs = F.coalesce(F.col("downs").cast("double"), F.lit(0.0))
    return kept.select(
        "id",
        (F.col("controversiality") > 0).cast("double").alias("label"),
        F.array_distinct(token_array("body")).alias("tokens"),
        downs.alias("downs"),
        F.coalesce((F.col("score") < 0).cast("double"), F.lit(0.0)).alias("negative"),
    )


def controversy_pipeline(min_df: float = 3.0, reg: float = 0.003) -> Pipeline:
    """Word presence (all words found in at least ``min_df`` comments),
    down-vote ranges and a negative-score flag into a ridge-regularized logistic
    regression.  The rate does not rise evenly with down votes, so each range,
    cut at quantiles of the training rows, has its own weight."""
    return Pipeline(stages=[
        CountVectorizer(inputCol="tokens", outputCol="words", minDF=min_df, vocabSize=ALL_WORDS, binary=True),
        QuantileDiscretizer(inputCol="downs", outputCol="downs_bucket", numBuckets=16, handleInvalid="keep"),
        OneHotEncoder(inputCol="downs_bucket", outputCol="downs_vec"),
        VectorAssembler(inputCols=["words", "downs_vec", "negative"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                           elasticNetParam=0.0, maxIter=100, standardization=False),
    ])


def train_controversy(df: DataFrame, model_path: str | None = None) -> tuple[PipelineModel, float]:
    """Fit on rows that are not held out, save to ``model_path`` when given,
    and return the model with its area under the ROC curve on held-out rows."""
    feats = controversy_features(df)
    model = controversy_pipeline().fit(feats.filter(~held_out()))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(feats.filter(held_out()))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    return model, auc


def score_controversy(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``(id, p_controversial)`` for every comment with id, body and
    controversiality."""
    scored = model.transform(controversy_features(df))
    return scored.select("id", vector_to_array("probability")[1].alias("p_controversial"))


def gild_term_effects(df: DataFrame) -> DataFrame:
    """``(term, n_comments, n_gilded, odds_ratio, coefficient)`` for every word:
    how much likelier comments with the word are gilded than comments without
    it in the same subreddit and of about the same length.

    Comments are counted per subreddit and length band (doubling lengths), with
    and without the word, and the bands' tables are combined into one
    Mantel-Haenszel odds ratio per word; ``coefficient`` is its logarithm.  Both are
    NULL where no band holds both sides.
    """
    require_columns(df, "body", "gilded", "subreddit")
    kept = df.filter(F.col("body").isNotNull() & F.col("gilded").isNotNull()).select(
        F.coalesce("subreddit", F.lit("")).alias("subreddit"),
        F.floor(F.log2(F.char_length("body") + F.lit(1.0))).alias("band"),
        (F.col("gilded") > 0).cast("long").alias("g"),
        F.array_distinct(token_array("body")).alias("tokens"))
    band = ["subreddit", "band"]
    totals = kept.groupBy(*band).agg(F.count(F.lit(1)).alias("all_n"), F.sum("g").alias("all_g"))
    words = (kept.select(*band, "g", F.explode("tokens").alias("term")).groupBy("term", *band)
             .agg(F.count(F.lit(1)).alias("n"), F.sum("g").alias("g")))
    with_plain, without_gilded = F.col("n") - F.col("g"), F.col("all_g") - F.col("g")
    without_plain = F.col("all_n") - F.col("n") - without_gilded
    sums = words.join(totals, band).groupBy("term").agg(
        F.sum("n").alias("n_comments"), F.sum("g").alias("n_gilded"),
        F.sum(F.col("g") * without_plain / F.col("all_n")).alias("up"),
        F.sum(with_plain * without_gilded / F.col("all_n")).alias("down"))
    ratio = F.when((F.col("up") > 0) & (F.col("down") > 0), F.col("up") / F.col("down"))
    return sums.select("term", "n_comments", "n_gilded", ratio.alias("odds_ratio"), F.log(ratio).alias("coefficient"))
