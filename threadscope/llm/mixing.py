"""Mixing documents so that domains reach target shares of all tokens.

A naive Bayes classifier trained on a labelled table gives every document a
share in each domain.  Projected gradient steps then fit a rate per document,
never below ``least_rate``, such that the expected tokens of each domain meet
the targets in least squares.  Everything runs as DataFrame operations; the
driver sees one total per domain and step.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.llm.sampling import labelled_sample
from threadscope.llm.tables import written


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    return docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))


def train_domains(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  domain: str = "lang", rows_per_domain: int = 2000,
                  features: int = 1 << 15) -> tuple[PipelineModel | None, list[str]]:
    """A classifier and its domains, from at most ``rows_per_domain`` documents of each;
    ``labelled`` has the ids and domains of some of ``docs``."""
    sample = written(labelled_sample(labelled, docs, doc_id, text, domain, rows_per_domain), "domain_sample")
    domains = sorted(r[0] for r in sample.select("label").distinct().collect())
    if not domains:
        return None, domains
    number = (F.array_position(F.lit(domains), F.col("label")) - 1).cast("double")
    stages = Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[ \\t-\\r]+"),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=features),
        NaiveBayes(labelCol="_domain", featuresCol="_features", predictionCol="_predicted",
                   rawPredictionCol="_raw", probabilityCol="_probability")])
    return stages.fit(_with_text(sample, "text").withColumn("_domain", number)), domains


def domain_shares(docs: DataFrame, model: PipelineModel, text: str = "text", evidence: float = 20.0) -> DataFrame:
    """Adds ``tokens`` (words) and ``shares``, the probability of each domain if
    the text had only ``evidence`` words like its own, which keeps shares soft."""
    scored = model.transform(_with_text(docs, text))
    raw = vector_to_array("_raw")
    weight = F.lit(evidence) / F.greatest(F.size("_words"), F.lit(evidence))
    powers = F.transform("_log", lambda x: F.exp((x - F.array_max("_log")) * F.col("_weight")))
    total = F.aggregate("_power", F.lit(0.0), lambda a, x: a + x)
    return (scored.select(*docs.columns, F.size("_words").alias("tokens"), raw.alias("_log"), weight.alias("_weight"))
            .withColumn("_power", powers).withColumn("shares", F.transform("_power", lambda x: x / total))
            .drop("_log", "_weight", "_power"))


def tempered_targets(totals: list[float], exponent: float = 0.7) -> list[float]:
    """Target shares between the present ones (1) and equal ones (0)."""
    powers = [max(t, 0.0) ** exponent if t > 0 else 0.0 for t in totals]
    return [p / (sum(powers) or 1.0) for p in powers]


def _dot(shares: str, weights: list[float]) -> Column:
    out = F.lit(0.0)
    for k, w in enumerate(weights):
        out = out + F.col(shares)[k] * float(w)
    return out


def mixing_rates(shared: DataFrame, targets: list[float] | None = None, least_rate: float = 0.0,
                 steps: int = 30, tolerance: float = 1e-3) -> DataFrame:
    """Adds ``rate`` to a table with ``tokens`` and ``shares``.

    ``targets`` are shares of all tokens by domain (``tempered_targets`` unless
    given).  The total stays as it is, or grows so far that no domain must shrink
    below ``least_rate``.  Documents without tokens have rate 1 or the least rate,
    whichever is larger.
    """
    def totals(rate: Column, n: int) -> list[float]:
        row = shared.withColumn("_rate", rate).agg(*[
            F.sum(F.col("_rate") * F.col("tokens") * F.col("shares")[k]) for k in range(n)]).first()
        return [v or 0.0 for v in row]

    n = shared.select(F.max(F.size("shares"))).first()[0] or 0
    rate = F.lit(max(1.0, least_rate))
    if not n:
        return shared.withColumn("rate", rate)
    present = totals(F.lit(1.0), n)
    targets = targets or tempered_targets(present)
    size = max([sum(present), *(least_rate * p / t for p, t in zip(present, targets) if t > 0)])
    wanted = [size * t for t in targets]
    for _ in range(steps):
        missing = [w - t for w, t in zip(wanted, totals(rate, n))]
        if max(abs(m) for m in missing) <= tolerance * max(size, 1.0):
            break
        # Weighted by a domain's present tokens the steps are at most 1 long for
        # any shares, so they never overshoot.
        step = _dot("shares", [m / p if p else 0.0 for m, p in zip(missing, present)])
        rate = F.greatest(F.lit(float(least_rate)), rate + F.when(F.col("tokens") > 0, step).otherwise(0.0))
    return shared.withColumn("rate", rate)


def mix_documents(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  domain: str = "lang", least_rate: float = 0.0) -> DataFrame:
    """``docs`` with ``tokens``, ``shares`` (in order of the domains' names), ``rate``
    and ``copies``, the whole number that the rate gives on average; a hash of the
    id decides which documents are rounded up.

    ``labelled`` has the ids and domains of some of ``docs``; without it every rate is 1.
    Columns of these names are replaced.
    """
    docs = docs.drop("tokens", "shares", "rate", "copies")
    model, domains = train_domains(docs, labelled, doc_id, text, domain)
    if model is None:
        return docs.withColumns({"tokens": F.lit(0), "shares": F.array().cast("array<double>"),
                                 "rate": F.lit(1.0), "copies": F.lit(1)})
    rated = mixing_rates(written(domain_shares(docs, model, text), "domain_shares"), least_rate=least_rate)
    chance = F.pmod(F.xxhash64(F.lit(7), doc_id), F.lit(1 << 20)) / float(1 << 20)
    return rated.withColumn("copies", F.floor(F.round("rate", 6) + chance).cast("int"))
