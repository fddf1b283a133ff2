"""Per-address behaviour features, a bot classifier and behaviour clusters (Spark MLlib).

Features are one aggregation over the parsed requests (distinct counts use HyperLogLog sketches,
so there is no row expansion for a busy address). The feature table, one row per address, is
checkpointed before fitting: logistic regression and k-means pass over their input many times,
and each pass would otherwise parse the whole log again. Training data is the small labelled
subset; scoring is a distributed transform of the feature table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import access_fields as A
from feedlens.operators.clients import latest_client_labels
from feedlens.sources.storage import materialize

# User agents of automated clients: crawlers, scanners, HTTP libraries and uptime probes.
AUTOMATED_AGENT_PATTERN = r"(?i)(bot|crawl|spider|scan|curl|wget|python|go-http|probe|headless|java/|libwww|httpclient)"

FEATURES = [
    "log_requests",
    "error_share",
    "server_error_share",
    "not_found_share",
    "resource_variety",
    "automated_agent_share",
    "no_referrer_share",
    "head_share",
    "log_agents",
    "log_mean_bytes",
]


def client_features(requests_with_rest: DataFrame) -> DataFrame:
    """One feature row per address from parsed requests carrying ``rest`` (referrer and agent)."""
    agent = A.agent_text(F.col("rest"))
    referrer = A.referrer_text(F.col("rest"))
    s = F.col("status")
    agg = requests_with_rest.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg((s >= 400).cast("double")).alias("error_share"),
        F.avg(((s >= 500) & (s <= 599)).cast("double")).alias("server_error_share"),
        F.avg((s == 404).cast("double")).alias("not_found_share"),
        F.approx_count_distinct("resource").alias("_resources"),
        F.avg(F.coalesce(agent.rlike(AUTOMATED_AGENT_PATTERN), F.lit(False)).cast("double")).alias("automated_agent_share"),
        F.avg(F.coalesce(referrer == "-", F.lit(True)).cast("double")).alias("no_referrer_share"),
        F.avg((F.col("method") == "HEAD").cast("double")).alias("head_share"),
        F.approx_count_distinct(agent).alias("_agents"),
        F.avg("response_size").alias("_mean_bytes"),
    )
    return agg.select(
        "ip",
        "requests",
        F.log1p("requests").alias("log_requests"),
        "error_share",
        "server_error_share",
        "not_found_share",
        (F.col("_resources") / F.col("requests")).alias("resource_variety"),
        "automated_agent_share",
        "no_referrer_share",
        "head_share",
        F.log1p("_agents").alias("log_agents"),
        F.log1p(F.greatest(F.col("_mean_bytes"), F.lit(0.0))).alias("log_mean_bytes"),
    )


def labelled_features(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features of addresses with a current label, with ``target`` 1.0 for 'bot' and 0.0 for 'human'."""
    latest = latest_client_labels(labels).where(F.col("label").isin("bot", "human"))
    return features.join(latest.select("ip", (F.col("label") == "bot").cast("double").alias("target")), "ip")


def train_bot_model(training: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Standardised logistic regression over ``FEATURES`` predicting ``target``."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_x", labelCol="target", maxIter=200, regParam=reg_param),
        ]
    )
    return pipeline.fit(training)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Features plus ``bot_score``, the model's probability of 'bot'."""
    scored = model.transform(features)
    return scored.withColumn("bot_score", F.get(vector_to_array(F.col("probability")), 1)).drop(
        "_raw", "_x", "rawPrediction", "probability", "prediction"
    )


def bot_classifier(requests_with_rest: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every address for automated traffic, learned from the latest analyst labels.

    Returns ip, bot_score in [0, 1], is_bot (score >= 0.5) and whether the address is labelled.
    Labels only train the model; scores come from request behaviour alone. If no address in the log is labelled, there is
    nothing to learn from: scores and verdicts are NULL.
    """
    features = materialize(client_features(requests_with_rest))
    training = materialize(labelled_features(features, labels))
    labelled = latest_client_labels(labels).select("ip", F.lit(True).alias("labeled"))
    if training.isEmpty():
        unscored = features.join(labelled, "ip", "left")
        return unscored.selectExpr("ip", "cast(NULL AS double) AS bot_score", "cast(NULL AS boolean) AS is_bot", "coalesce(labeled, false) AS labeled")
    model = train_bot_model(training)
    return (
        score(model, features)
        .join(labelled, "ip", "left")
        .select(
            "ip",
            "bot_score",
            (F.col("bot_score") >= 0.5).alias("is_bot"),
            F.coalesce(F.col("labeled"), F.lit(False)).alias("labeled"),
        )
    )


def label_agreement(requests_with_rest: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Per label source, how often the classifier agrees with the latest labels, to find unreliable sources.

    Labelled addresses are dealt to ``folds`` parts, and each part is judged by a model of the others, so no
    verdict has seen its own label. Where the others hold no label, there is no verdict and no agreement.
    """
    latest = latest_client_labels(labels).select("ip", "label", "source")
    features = client_features(requests_with_rest).join(latest, "ip").withColumn("target", (F.col("label") == "bot").cast("double"))
    features = materialize(features.withColumn("fold", F.pmod(F.xxhash64("ip"), F.lit(folds))))
    verdicts = []
    for fold in range(folds):
        training = features.where((F.col("fold") != fold) & F.col("label").isin("bot", "human"))
        part = features.where(F.col("fold") == fold)
        judged = part.withColumn("bot_score", F.lit(None).cast("double")) if training.isEmpty() else score(train_bot_model(training), part)
        verdicts.append(judged.select("ip", F.when(F.col("bot_score") >= 0.5, "bot").when(F.col("bot_score") < 0.5, "human").alias("verdict")))
    verdict = reduce(DataFrame.unionByName, verdicts).withColumn("seen", F.lit(True))
    agreed = F.count_if(F.col("verdict") == F.col("label"))
    per_source = latest.join(verdict, "ip", "left").groupBy("source").agg(F.count(F.lit(1)).alias("labeled"), F.count("seen").alias("scored"), agreed.alias("agreed"))
    return per_source.withColumn("agree_pct", F.try_divide("agreed", "scored") * 100)


def client_clusters(requests_with_rest: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Group addresses into ``k`` behaviour clusters with k-means over standardised features.

    Returns ip, cluster and the features, so each cluster can be described by its averages.
    """
    features = materialize(client_features(requests_with_rest))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    clustered = pipeline.fit(features).transform(features)
    return clustered.select("ip", F.col("cluster").cast("int"), "requests", *FEATURES)
