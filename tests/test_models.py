"""The learned models: held-out accuracy of the agent classifier against the
rule labels, and the shape of the client clusters."""

from __future__ import annotations

from pyspark.sql import functions as F

from linestats.operators.models import agent_examples, classify_agents, cluster_clients, train_agent_classifier
from linestats.plans import access_log


def test_classifier_agrees_with_rules_on_held_out_agents(spark, sf001):
    agents = access_log.user_agents(spark, sf001)
    examples = agent_examples(agents).filter(F.col("browser") != "Unknown")
    held = F.pmod(F.xxhash64("user_agent"), F.lit(4)) == 0
    model = train_agent_classifier(examples.filter(~held))
    scored = classify_agents(model, examples.filter(held)).join(examples.select("user_agent", "browser"), "user_agent")
    total = scored.agg(F.sum("n")).first()[0]
    right = scored.filter(F.col("browser_guess") == F.col("browser")).agg(F.sum("n")).first()[0]
    assert total > 0
    assert right / total >= 0.9


def test_guesses_cover_every_unknown_agent(spark, odd):
    guesses = access_log.agent_browser_guesses(spark, odd)
    agents = access_log.user_agents(spark, odd)
    unknown = agent_examples(agents).filter(F.col("browser") == "Unknown")
    assert guesses.count() == unknown.count()
    assert guesses.filter(F.col("browser_guess").isNull() | (F.col("browser_guess") == "Unknown")).count() == 0
    assert guesses.filter((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0


def test_clusters_one_row_per_client(spark, sf001):
    clusters = access_log.client_clusters(spark, sf001)
    rows = clusters.collect()
    assert len(rows) == len({r.client for r in rows})
    assert {r.cluster for r in rows} <= set(range(4))
    sizes = {}
    for r in rows:
        sizes[r.cluster] = sizes.get(r.cluster, 0) + 1
    busiest = max(rows, key=lambda r: r.n)
    assert sizes[busiest.cluster] < max(sizes.values()) or len(sizes) == 1


def test_clustering_reads_the_requests_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    rows = spark.range(2000).selectExpr(
        "concat('c', id % 50) AS client", "concat('/', id % 7 * (id % 50)) AS path", "CAST(200 + id % 3 * 100 AS int) AS status",
        "concat('agent', id % 11) AS user_agent", "timestamp_seconds(id * 600) AS event_time",
    )
    clusters = cluster_clients(rows.mapInArrow(counted, rows.schema))
    assert clusters.count() == 50 and read.value == 2000
