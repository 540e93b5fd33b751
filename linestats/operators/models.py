"""Learned models over request data, trained with Spark ML.

* ``cluster_clients``: k-means over per-client traffic features, to tell
  crawlers and tools from people using browsers;
* ``train_agent_classifier`` / ``classify_agents``: a logistic model that
  learns browser families from agents the rules can label, to guess a family
  for agents the rules leave ``Unknown``.

Training data is aggregated first (one row per client, one row per distinct
agent weighted by its lines), so the models see data that grows with the
number of clients and agents, not with the number of requests.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestats.functions.clock import floor_to
from linestats.functions.weblog import UNKNOWN, attribute
from linestats.sources.scratch import written

CLIENT_FEATURES = ("log_requests", "log_pages", "error_share", "log_agents", "log_hours")


def client_features(requests: DataFrame) -> DataFrame:
    """Per client: ``client, n, n_pages, n_errors, n_agents, n_hours`` and the
    scaled-down features used for clustering. Distinct counts are planned as
    two-step aggregations, so a very busy client is reduced before its rows
    are gathered."""
    per = requests.groupBy("client").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("path").alias("n_pages"),
        F.count_if(F.col("status").between(400, 599)).alias("n_errors"),
        F.count_distinct("user_agent").alias("n_agents"),
        F.count_distinct(floor_to(F.col("event_time"), 3600)).alias("n_hours"),
    )
    return per.select(
        "*",
        F.log1p("n").alias("log_requests"),
        F.log1p("n_pages").alias("log_pages"),
        (F.col("n_errors") / F.col("n")).alias("error_share"),
        F.log1p("n_agents").alias("log_agents"),
        F.log1p("n_hours").alias("log_hours"),
    )


def cluster_clients(requests: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """``client, cluster, n, n_pages, n_errors, n_agents, n_hours``: k-means
    clusters of clients over standardized traffic features. These are written once,
    as scaling, clustering and the result each read them."""
    feats = written(client_features(requests), "clients")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(CLIENT_FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select("client", "cluster", "n", "n_pages", "n_errors", "n_agents", "n_hours")


def agent_examples(agents: DataFrame, agent: str = "user_agent") -> DataFrame:
    """One row per distinct agent: ``user_agent, n, browser`` with the
    rule-based label (``Unknown`` when no rule matches)."""
    distinct = agents.groupBy(F.col(agent).alias("user_agent")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    return distinct.withColumn("browser", attribute("user_agent", "browser"))


def train_agent_classifier(examples: DataFrame, features: int = 1 << 18) -> PipelineModel:
    """Multinomial logistic regression over hashed agent tokens, trained on
    rule-labelled agents weighted by their line counts. Unlike naive Bayes it
    learns that tokens shared by several families (``Safari`` appears in
    Chrome and Edge agents too) say little on their own."""
    labelled = examples.filter(F.col("browser") != UNKNOWN)
    indexer = StringIndexer(inputCol="browser", outputCol="_label", handleInvalid="keep")
    pipeline = Pipeline(
        stages=[
            indexer,
            RegexTokenizer(inputCol="user_agent", outputCol="_tokens", pattern=r"[^A-Za-z0-9.]+", toLowercase=False),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=features),
            LogisticRegression(
                featuresCol="_tf", labelCol="_label", weightCol="n", predictionCol="_pred", regParam=1e-4, maxIter=200
            ),
        ]
    )
    return pipeline.fit(labelled)


def classify_agents(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """``user_agent, n, browser_guess, confidence`` for the given agents."""
    labels = model.stages[0].labels
    scored = model.transform(examples)
    to_name = IndexToString(inputCol="_pred", outputCol="browser_guess", labels=labels)
    named = to_name.transform(scored)
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return named.select("user_agent", F.col("n").cast("bigint").alias("n"), "browser_guess", confidence.alias("confidence"))
