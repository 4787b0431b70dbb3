"""Rounds of iterative jobs leave the edges where they are."""

import pytest

from weft.operators.components import strongly_connected_components
from weft.operators.cores import core_numbers
from weft.operators.graph import Graph
from weft.operators.spread import earliest_arrival
from weft.storage import Scratch


class Watched(Scratch):
    """Remembers how each stage was planned."""

    def __init__(self, spark, label):
        super().__init__(spark, label)
        self.plans = {}

    def save(self, df, name):
        self.plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return super().save(df, name)

    def save_bucketed(self, df, name, keys, buckets):
        self.plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return super().save_bucketed(df, name, keys, buckets)


@pytest.fixture()
def no_broadcast(spark):
    """Joins as they are planned for tables too large to send to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


RING = [(i, (i + 1) % 12) for i in range(12)] + [(0, 5), (3, 20), (20, 21)]


@pytest.mark.parametrize("stage, run", [
    ("cores-2", lambda edges, scratch: core_numbers(edges, scratch)),
    ("known-2", lambda edges, scratch: earliest_arrival(edges.selectExpr("src a", "dst b", "src + 1 at"), 0, scratch)),
    ("scc-1-labels-2", lambda edges, scratch: strongly_connected_components(Graph.from_edges(edges), scratch)),
])
def test_rounds_read_edges_from_their_buckets(spark, no_broadcast, stage, run):
    scratch = Watched(spark, "rounds")
    run(spark.createDataFrame(RING, "src bigint, dst bigint"), scratch)
    assert "Bucketed: true" in scratch.plans[stage]
