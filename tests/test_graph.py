import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force as ref
from weft.operators import components, pagerank as ranking, rank_blocks
from weft.operators.components import connected_components, strongly_connected_components
from weft.operators.graph import Graph
from weft.operators.pagerank import pagerank, pagerank_fixed_point
from weft.plans import social
from weft.storage import Scratch, list_children

PEOPLE = [(1, "Alice", 28), (2, "Bob", 27), (3, "Charlie", 65), (4, "David", 42), (5, "Ed", 55), (6, "Fran", 50)]
LIKES = [(2, 1, 7), (2, 4, 2), (3, 2, 4), (3, 6, 3), (4, 1, 1), (5, 2, 2), (5, 3, 8), (5, 6, 3)]
CYCLIC = [(1, 2), (2, 3), (3, 1), (7, 1), (8, 1), (1, 7), (1, 8), (4, 5), (5, 6), (6, 4), (9, 10)]


@pytest.fixture()
def people(spark):
    members = spark.createDataFrame(PEOPLE, "member_id long, name string, age int")
    follows = spark.createDataFrame(LIKES, "src long, dst long, weight int")
    return social.social_graph(members, follows)


@pytest.fixture()
def cyclic(spark):
    vertices = spark.createDataFrame([(i, 1) for i in range(1, 12)], "id long, attr int")
    edges = spark.createDataFrame([(s, d, 1) for s, d in CYCLIC], "src long, dst long, attr int")
    return Graph.from_tables(vertices, edges)


def as_dict(df, key="id", value=None):
    return {r[key]: (r[value] if value else tuple(r)) for r in df.collect()}


def test_degrees_and_profile(people):
    assert as_dict(people.in_degrees(), value="in_degree") == {1: 2, 2: 2, 3: 1, 4: 1, 6: 2}
    assert as_dict(people.out_degrees(), value="out_degree") == {2: 2, 3: 2, 4: 1, 5: 3}
    profile = as_dict(people.degree_profile())
    assert profile[5][3:] == (0, 3) and profile[1][3:] == (2, 0)
    balanced = people.degree_profile().filter(F.col("in_degree") == F.col("out_degree"))
    assert sorted(r.name for r in balanced.collect()) == ["Bob", "David"]


def test_triplets_and_filters(people):
    assert people.triplets().count() == 8
    heavy = Graph(people.vertices, people.edges.filter(F.col("weight") > 5)).triplets()
    assert sorted((r.src_name, r.dst_name) for r in heavy.collect()) == [("Bob", "Alice"), ("Ed", "Charlie")]
    older = people.vertices.filter(F.col("age") > 30)
    assert sorted(r.name for r in older.collect()) == ["Charlie", "David", "Ed", "Fran"]


def test_follower_statistics(people):
    stats = social.follower_profile_table(people)
    got = {r.member_id: (r.oldest_follower_name, r.mean_follower_age) for r in stats.collect()}
    assert got == {1: ("David", 34.5), 2: ("Charlie", 60.0), 3: ("Ed", 55.0), 4: ("Bob", 27.0),
                   5: (None, None), 6: ("Charlie", 60.0)}


def test_cohort_components(spark, people):
    got = {r.member_id: (r.weak_component, r.strong_component)
           for r in social.cohort_component_table(people, Scratch(spark, "t")).collect()}
    assert got == {3: (3, 3), 4: (4, 4), 5: (3, 5), 6: (3, 6)}


def test_mutual_pairs(spark):
    members = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "member_id long, name string, age int")
    follows = spark.createDataFrame([(1, 2, 1), (2, 1, 1), (2, 1, 3), (3, 3, 1), (1, 3, 1), (4, 5, 1), (5, 4, 1)],
                                    "src long, dst long, weight int")
    got = sorted(tuple(r) for r in social.mutual_pairs(social.social_graph(members, follows)).collect())
    assert got == [(1, "a", 2, "b"), (4, None, 5, None)]


def test_follow_back_rates_against_brute_force(spark):
    # Made-up follows with a parallel edge, a self-loop, a one-way edge, a
    # much-followed member 9 and endpoints missing from the members table.
    members = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (9, "z", 40)], "member_id long, name string, age int")
    rows = [(1, 2), (2, 1), (2, 1), (3, 3), (1, 3), (4, 9), (9, 4), (5, 9), (6, 9), (1, 9), (9, 1), (7, 9)]
    follows = spark.createDataFrame([(a, b, 1) for a, b in rows], "src long, dst long, weight int")
    edges = {(a, b) for a, b in rows if a != b}
    names = {1: "a", 2: "b", 9: "z"}
    want = {}
    for member in {b for _, b in edges}:
        followers = {a for a, b in edges if b == member}
        back = sum(1 for a in followers if (member, a) in edges)
        want[member] = (names.get(member), len(followers), back, back / len(followers))
    got = {r.member_id: (r.name, r.followers, r.followed_back, r.follow_back_rate)
           for r in social.follow_back_rates(social.social_graph(members, follows)).collect()}
    assert got == want


def test_missing_endpoints_become_vertices(spark):
    members = spark.createDataFrame([(1, "b", 3), (1, "a", 9), (1, None, 1), (2, "x", 5)],
                                    "member_id long, name string, age int")
    follows = spark.createDataFrame([(1, 7, 1), (7, 2, None)], "src long, dst long, weight int")
    vertices = as_dict(social.social_graph(members, follows).vertices)
    assert vertices == {1: (1, None, 1), 2: (2, "x", 5), 7: (7, None, None)}


def test_subgraph_and_vertex_count(spark):
    vertices = spark.createDataFrame([(0, 0), (1, 1), (2, 2)], "id long, attr int")
    edges = spark.createDataFrame([(0, 1, 0), (0, 2, 0), (1, 0, 0), (2, 1, 0)], "src long, dst long, attr int")
    sub = Graph.from_tables(vertices, edges).subgraph(F.col("id") != 0, F.col("src") != 0)
    assert sub.vertices.count() == 2
    assert [tuple(r) for r in sub.edges.select("src", "dst").collect()] == [(2, 1)]


def test_cyclic_components_and_ranks(spark, cyclic):
    weak = as_dict(connected_components(cyclic, Scratch(spark, "t")), value="component")
    strong = as_dict(strongly_connected_components(cyclic, Scratch(spark, "t")), value="component")
    assert weak == {1: 1, 2: 1, 3: 1, 7: 1, 8: 1, 4: 4, 5: 4, 6: 4, 9: 9, 10: 9, 11: 11}
    assert strong == {1: 1, 2: 1, 3: 1, 7: 1, 8: 1, 4: 4, 5: 4, 6: 4, 9: 9, 10: 10, 11: 11}
    ranks = as_dict(pagerank(cyclic, Scratch(spark, "t")), value="rank")
    expected = {1: 2.041763, 2: 0.728500, 7: 0.728500, 8: 0.728500, 3: 0.769069, 4: 0.999433,
                5: 0.999433, 6: 0.999433, 9: 0.15, 10: 0.2775, 11: 0.15}
    assert all(abs(ranks[v] - r) < 1e-6 for v, r in expected.items())
    exact = as_dict(pagerank_fixed_point(cyclic, Scratch(spark, "t")), value="rank")
    fixed = {1: 2.043444, 2: 0.728976, 3: 0.769629, 4: 1.0, 9: 0.15, 10: 0.2775, 11: 0.15}
    assert all(abs(exact[v] - r) <= 0.01 * r for v, r in fixed.items())
    normalized = as_dict(pagerank(cyclic, Scratch(spark, "t"), normalize=True), value="rank")
    assert abs(sum(normalized.values()) - 11) < 1e-9


def test_full_outer_degrees_skip_isolated(cyclic):
    paired = cyclic.in_degrees().join(cyclic.out_degrees(), "id", "full")
    got = as_dict(paired)
    assert len(got) == 10 and got[9] == (9, None, 1) and got[10] == (10, 1, None) and 11 not in got


def random_graph(rng, n, m):
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
    edges += [(i, i + 1) for i in range(n, n + 30)]          # a long chain
    edges += [(n + 40 + i, n + 40 + (i + 1) % 12) for i in range(12)]  # a long cycle
    edges += edges[:5]                                       # parallel repeats
    edges += [(3, 3)]                                        # a self-loop
    vertices = sorted({v for e in edges for v in e} | {n + 100, n + 101})  # isolated vertices
    return vertices, edges


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_against_brute_force(spark, seed):
    rng = random.Random(seed)
    vertices, edges = random_graph(rng, 60, 90)
    ids = rng.sample(range(10_000), len(vertices))         # scramble ids so order is not a hint
    remap = dict(zip(vertices, ids))
    vertices = [remap[v] for v in vertices]
    edges = [(remap[s], remap[d]) for s, d in edges]
    graph = Graph.from_tables(
        spark.createDataFrame([(v,) for v in vertices], "id long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    assert as_dict(connected_components(graph, Scratch(spark, "t")), value="component") == \
        ref.weak_components(vertices, edges)
    expected_strong = ref.strong_components(vertices, edges)
    got = strongly_connected_components(graph, Scratch(spark, "t"))
    assert as_dict(got, value="component") == expected_strong
    ranks = as_dict(pagerank(graph, Scratch(spark, "t")), value="rank")
    expected = ref.delta_pagerank(vertices, edges)
    assert all(abs(ranks[v] - expected[v]) < 1e-9 for v in vertices)


def test_results_do_not_depend_on_partitioning(spark):
    rng = random.Random(7)
    vertices, edges = random_graph(rng, 50, 80)
    labels = []
    for parts in (1, 7):
        graph = Graph.from_tables(
            spark.createDataFrame([(v,) for v in vertices], "id long").repartition(parts),
            spark.createDataFrame(edges, "src long, dst long").repartition(parts),
        )
        labels.append(as_dict(strongly_connected_components(graph, Scratch(spark, "t")), value="component"))
    assert labels[0] == labels[1]


def test_strong_components_lie_inside_weak_ones(spark):
    rng = random.Random(11)
    vertices, edges = random_graph(rng, 80, 140)
    graph = Graph.from_tables(spark.createDataFrame([(v,) for v in vertices], "id long"),
                              spark.createDataFrame(edges, "src long, dst long"))
    weak = as_dict(connected_components(graph, Scratch(spark, "t")), value="component")
    strong = as_dict(strongly_connected_components(graph, Scratch(spark, "t")), value="component")
    by_strong = {}
    for v, c in strong.items():
        by_strong.setdefault(c, set()).add(weak[v])
    assert all(len(w) == 1 for w in by_strong.values())


def test_empty_edge_set(spark):
    graph = Graph.from_tables(spark.createDataFrame([(1,), (2,)], "id long"),
                              spark.createDataFrame([], "src long, dst long"))
    assert as_dict(strongly_connected_components(graph, Scratch(spark, "t")), value="component") == {1: 1, 2: 2}
    assert as_dict(connected_components(graph, Scratch(spark, "t")), value="component") == {1: 1, 2: 2}
    assert as_dict(pagerank(graph, Scratch(spark, "t")), value="rank") == {1: 0.15, 2: 0.15}


def test_top_followed_by_age_breaks_ties_by_id(spark):
    # Made-up members: two ages with ties in follower counts, one member of unknown age.
    members = spark.createDataFrame(
        [(1, "a", 30), (2, "b", 30), (3, "c", 30), (4, "d", 30), (5, "e", 40), (6, "f", None)],
        "member_id long, name string, age int",
    )
    follows = spark.createDataFrame(
        [(9, 1, 1), (8, 1, 1), (9, 2, 1), (8, 2, 1), (9, 3, 1), (9, 4, 1), (9, 4, 1), (9, 5, 1), (9, 6, 1)],
        "src long, dst long, weight int",
    )
    got = sorted((r.age if r.age is not None else -1, r.rank, r.member_id, r.followers)
                 for r in social.top_followed_by_age(social.social_graph(members, follows), 3).collect())
    # Member 4's two parallel edges both count; member 3 is fourth at age 30.
    assert got == [(-1, 1, 6, 1), (30, 1, 1, 2), (30, 2, 2, 2), (30, 3, 4, 2), (40, 1, 5, 1)]


def test_follower_age_gaps(people):
    gaps = as_dict(social.follower_age_gaps(people), key="member_id", value="mean_age_gap")
    # Alice (28) is followed by Bob (27) and David (42); Fran (50) by Charlie (65) and Ed (55).
    assert gaps[1] == pytest.approx(28 - (27 + 42) / 2)
    assert gaps[6] == pytest.approx(50 - (65 + 55) / 2)
    assert set(gaps) == {1, 2, 3, 4, 6}


def final_plan(df):
    """The plan that ran, after adaptive execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture()
def without_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_hot_vertex_is_split_in_component_rounds(spark, without_broadcast):
    scratch = Scratch(spark, "t")
    # Made-up edges: vertex 0 has two thirds of them.
    hot = F.when(F.col("id") % 3 > 0, F.lit(0)).otherwise(F.col("id") * 7 % 9973)
    edges = spark.range(0, 60_000, 1, 8).select((F.col("id") + 10_000).alias("hi"), hot.alias("lo"))
    edges = scratch.save(edges, "edges")
    assert "skew=true" in final_plan(components._large_star(edges, scratch, "large"))
    turned = edges.select(F.lit(100_000).cast("long").alias("hi"), F.col("hi").alias("lo")).unionByName(edges)
    assert "skew=true" in final_plan(components._small_star(turned, scratch, "small"))


def test_rank_rounds_join_once_and_leave_links_in_place(spark, cyclic, without_broadcast):
    scratch = Scratch(spark, "t")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = scratch.save_bucketed(ranking._links(cyclic, scratch, 2), "links", ["src", "part"], partitions)
    links = links.filter("src is not null and part is not null and dst is not null")
    active = links.select(F.col("src").alias("id"), F.lit(0.15).alias("delta"), F.lit(1).alias("parts")).distinct()
    plan = final_plan(ranking._rounds(links, active, 0.15, 1e-4, 0, 4))
    assert plan.count("SortMergeJoin") == 4
    scratch.drop("links")


def test_rank_links_are_one_file_a_bucket_and_deltas_stay_in_place(spark, cyclic, without_broadcast):
    scratch, partitions = Scratch(spark, "t"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        links, active, *keys = ranking._saved_links(cyclic, scratch, 0.15, 1 << 17)
        files = [name for name in list_children(spark, scratch.path("links")) if name.startswith("part-")]
        assert len(files) <= partitions
        plan = final_plan(ranking._rounds(links, active, 0.15, 1e-4, 0, 4, *keys))
        # The first deltas are dealt out, then only what each round sends.
        assert plan.count("SortMergeJoin") == 4 and plan.count("+- Exchange hashpartitioning") == 5
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    scratch.drop("links")


def test_ranks_do_not_depend_on_parts_of_a_senders_links(spark, cyclic):
    whole, _ = ranking._run(cyclic, Scratch(spark, "t"), 0.15, 1e-4, None, None, 8)
    parted, _ = ranking._run(cyclic, Scratch(spark, "t"), 0.15, 1e-4, None, None, 8, part_links=1)
    whole, parted = as_dict(whole, value="rank"), as_dict(parted, value="rank")
    assert whole.keys() == parted.keys() and all(abs(whole[v] - parted[v]) < 1e-12 for v in whole)


def test_exact_ranks_of_a_circle_take_few_rounds(spark):
    # Made-up edges: 300 followers of one of two who follow each other.
    edges = spark.createDataFrame([(0, 1), (1, 0)] + [(n, 0) for n in range(2, 302)], "src bigint, dst bigint")
    ranks = as_dict(pagerank_fixed_point(Graph.from_edges(edges), Scratch(spark, "t"), max_rounds=20), value="rank")
    first = (0.15 + 0.85 * (300 * 0.15 + 0.15)) / (1 - 0.85 ** 2)
    assert ranks[0] == pytest.approx(first, rel=0.01) and ranks[1] == pytest.approx(0.15 + 0.85 * first, rel=0.01)
    assert ranks[2] == pytest.approx(0.15)


def test_rank_blocks_tell_each_other_in_one_row(spark):
    # Made-up edges: everyone follows 20 others, some of them twice.
    edges = spark.range(400).selectExpr("id as src", "explode(sequence(1, 20)) as n").selectExpr("src", "(src * n + n * n) % 397 as dst")
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    told = []

    class Watched(Scratch):
        def save(self, df, name):
            saved = super().save(df, name)
            if name.startswith("told"):
                told.append(saved.groupBy("block").count().agg(F.max("count"), F.count("*")).first())
            return saved

    received, _ = rank_blocks.gains(edges, degrees, Watched(spark, "t"), 0.15, 1e-4, None, 8, block_links=800)
    assert told and all(most <= blocks + 1 for most, blocks in told) and told[0][1] > 8
    plain, _ = ranking._run(Graph.from_edges(edges), Scratch(spark, "t"), 0.15, 1e-4, None, None, 8, part_links=1)
    plain, received = as_dict(plain, value="rank"), as_dict(received, value="delta")
    assert all(plain[v] == pytest.approx(0.15 + received[v], abs=1e-12) for v in plain)


def test_a_core_is_merged_before_components_are_looked_for(spark):
    # Made-up edges: a circle of 50 with short cuts through 30, a tail in, a tail out and two others.
    circle = [(n, n % 50 + 11) for n in range(11, 61)] + [(n, 30) for n in range(11, 61)] + [(30, n) for n in range(11, 50)]
    edges = spark.createDataFrame([*circle, (5, 12), (40, 70), (70, 3), (80, 81), (81, 80)], "src long, dst long")
    graph = Graph.from_edges(edges)
    merged, core = components.merge_core(graph, Scratch(spark, "t"), max_steps=1)
    assert core == 11 and merged.edges.count() < 30
    for find in (connected_components, strongly_connected_components):
        whole, rest = (as_dict(find(g, Scratch(spark, "t")), value="component") for g in (graph, merged))
        assert whole == {v: rest.get(v, rest[core]) for v in whole}
