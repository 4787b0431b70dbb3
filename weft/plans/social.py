"""Jobs over the social graph: ``members`` are vertices, ``follows`` edges.

The vertex table has one row per distinct ``member_id`` (a repeated id keeps
its smallest ``(name, age)``), plus every follows endpoint missing from
``members`` with null attributes.  Edges are the follows rows unchanged,
directed follower to followed; repeats, parallel edges and self-loops count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.fields import format_sentence
from weft.operators.communities import count_triangles, hops_to
from weft.operators.components import connected_components as weak_components
from weft.operators.components import merge_core
from weft.operators.components import strongly_connected_components as strong_components
from weft.operators.cores import core_numbers as deepest_cores
from weft.operators.forests import bridges
from weft.operators.graph import Graph
from weft.operators.ordering import with_position
from weft.operators.pagerank import pagerank as delta_pagerank
from weft.operators.pagerank import pagerank_fixed_point as fixed_point_pagerank
from weft.operators.similar_sets import similar_sets
from weft.operators.walks import STEPS, expected_visits
from weft.sources.text import read_csv, write_csv
from weft.storage import Scratch
from weft.tables import load

LANDMARKS = 5  # most-followed members that distances lead to
ADULT_AGE = 30        # cohort threshold, inclusive
OLDER_THAN = 30       # vertex filter threshold, exclusive
HEAVY_WEIGHT = 5      # edge filter threshold, exclusive
TOP_PER_AGE = 3       # members reported per age by follower count
SUGGESTIONS = 10      # people suggested to a member from walks
PAGERANK_TOL = 1e-4
RESET_PROBABILITY = 0.15


def social_graph(members: DataFrame, follows: DataFrame) -> Graph:
    return Graph.from_tables(members.select("member_id", "name", "age"), follows, id_col="member_id")


def load_graph(spark: SparkSession, data_dir: str) -> Graph:
    return social_graph(load(spark, data_dir, "members"), load(spark, data_dir, "follows"))


def load_saved_graph(spark: SparkSession, data_dir: str) -> Graph:
    """The graph with its vertices saved once, for jobs that join edges to all
    of them: both sides are then dealt out for the join, and adaptive execution
    can split a celebrity's edges or those of one who follows very many."""
    graph = load_graph(spark, data_dir)
    return Graph(Scratch(spark, "vertices").save(graph.vertices, "all"), graph.edges)


def load_linked_members(spark: SparkSession, data_dir: str) -> Graph:
    """The graph for jobs that start from its edges.  Endpoints without a
    member row are left out of the vertices: a join finds nothing for them
    either way.  The vertices are saved once, so that joins deal out both
    sides anew and adaptive execution can split a celebrity's edges."""
    members = load(spark, data_dir, "members")
    follows = load(spark, data_dir, "follows")
    vertices = social_graph(members, follows.limit(0)).vertices
    return Graph(Scratch(spark, "members").save(vertices, "vertices"), follows)


def _as_members(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "member_id")


def follower_stats(graph: Graph) -> DataFrame:
    """Per followed vertex: oldest follower (highest age, lowest id on ties)
    and mean follower age over in-edges, null ages ignored."""
    followers = graph.aggregate_messages(
        message={"age": F.col("src_age"), "older": F.struct((-F.col("src_age")).alias("neg_age"), F.col("src").alias("fid"))},
        merge={
            "mean_follower_age": F.avg("age"),
            "_best": F.min(F.when(F.col("age").isNotNull(), F.col("older"))),
        },
        sender_attrs=["age"],
    )
    named = graph.vertices.select(
        F.col("id").alias("oldest_follower_id"),
        F.col("name").alias("oldest_follower_name"),
        F.col("age").alias("oldest_follower_age"),
    )
    return followers.select("id", "mean_follower_age", F.col("_best.fid").alias("oldest_follower_id")).join(
        named, "oldest_follower_id", "left"
    )


def follower_profile_table(graph: Graph) -> DataFrame:
    profile = graph.degree_profile().join(follower_stats(graph), "id", "left")
    return _as_members(profile).select(
        "member_id", "name", "age", "in_degree", "out_degree",
        "oldest_follower_id", "oldest_follower_name", "mean_follower_age",
    )


def cohort_component_table(graph: Graph, scratch: Scratch, min_age: int = ADULT_AGE) -> DataFrame:
    cohort = graph.subgraph(vertex_pred=F.col("age") >= min_age)
    cohort = Graph(scratch.save(cohort.vertices, "cohort-vertices"), scratch.save(cohort.edges.select("src", "dst"), "cohort-edges"))
    merged, core = merge_core(cohort, scratch)
    weak = weak_components(merged, scratch).withColumnRenamed("component", "weak_component")
    strong = strong_components(merged, scratch).withColumnRenamed("component", "strong_component")
    labels = scratch.save(weak.join(strong, "id"), "cohort-labels")
    joined = cohort.vertices.select("id", "name").join(labels, "id", "left")
    if core is not None:  # Who was merged has no labels but those of the core.
        of_core = labels.filter(F.col("id") == core).first()
        joined = joined.fillna({name: of_core[name] for name in ("weak_component", "strong_component")})
    return _as_members(joined).select("member_id", "name", "weak_component", "strong_component")


def _followings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "follows").filter("src != dst").select("src", "dst").distinct()


def similar_followings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with the same interests: pairs that share at least half of all
    whom either of them follows.  Who follows fewer than three is left out."""
    scratch = Scratch(spark, "similar-followings")
    followings = scratch.save(_followings(spark, data_dir).select(F.col("src").alias("id"), F.col("dst").alias("item")), "followings")
    return similar_sets(followings, scratch).withColumnsRenamed({"a": "member_a", "b": "member_b"})


def most_met(edges: DataFrame, scratch: Scratch, most: int = SUGGESTIONS, steps: int = STEPS) -> DataFrame:
    """``member_id, suggested_id, visits``: for every ``src`` of distinct edges
    up to ``most`` vertices that random walks from it meet most often, without
    itself and those it leads to already.  Ties go to the lower id."""
    met = expected_visits(edges, scratch, steps=steps).filter("id != other")
    known = edges.select(F.col("src").alias("id"), F.col("dst").alias("other"))
    best_first = Window.partitionBy("id").orderBy(F.col("visits").desc(), "other")
    ranked = met.join(known, ["id", "other"], "left_anti").withColumn("_rank", F.row_number().over(best_first))
    return ranked.filter(F.col("_rank") <= most).select(F.col("id").alias("member_id"), F.col("other").alias("suggested_id"), "visits")


def walk_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom to follow next: the ten people that random walks along follows meet
    most often, of those a member doesn't follow yet."""
    scratch = Scratch(spark, "walks")
    return most_met(scratch.save(_followings(spark, data_dir), "followings"), scratch)


# ---------------------------------------------------------------------------
# Query functions over a folder of input tables.

def graph_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_members(load_graph(spark, data_dir).vertices).select("member_id", "name", "age")


def filter_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices = load_graph(spark, data_dir).vertices.filter(F.col("age") > OLDER_THAN)
    return _as_members(vertices).select("member_id", "name", "age")


_TRIPLET_COLUMNS = ["src", "src_name", "src_age", "dst", "dst_name", "dst_age", "weight"]


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_linked_members(spark, data_dir).triplets().select(*_TRIPLET_COLUMNS)


def filter_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = load_linked_members(spark, data_dir)
    heavy = Graph(graph.vertices, graph.edges.filter(F.col("weight") > HEAVY_WEIGHT))
    return heavy.triplets().select(*_TRIPLET_COLUMNS)


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_members(load_graph(spark, data_dir).in_degrees())


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    follows = load(spark, data_dir, "follows")
    return _as_members(Graph(follows.select(F.col("src").alias("id")), follows).out_degrees())


def map_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices = load_graph(spark, data_dir).vertices
    return _as_members(vertices).select(
        "member_id", "name", "age", F.lit(0).alias("in_deg"), F.lit(0).alias("out_deg")
    )


def outer_join_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = load_graph(spark, data_dir)
    joined = graph.outer_join_vertices(graph.out_degrees(), default={"out_degree": 0})
    return _as_members(joined).select("member_id", "name", "age", F.col("out_degree").cast("bigint"))


def degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_members(load_graph(spark, data_dir).degree_profile()).select(
        "member_id", "name", "age", "in_degree", "out_degree"
    )


def balanced_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = load_graph(spark, data_dir).degree_profile()
    return _as_members(profile.filter(F.col("in_degree") == F.col("out_degree"))).select(
        "member_id", "name", F.col("in_degree").alias("degree")
    )


def subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = load_linked_members(spark, data_dir)
    kept = graph.subgraph(vertex_pred=F.col("age") >= ADULT_AGE, edge_pred=F.col("weight") > HEAVY_WEIGHT)
    return kept.edges.select("src", "dst", "weight")


def vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = load_graph(spark, data_dir)
    with_out = graph.outer_join_vertices(graph.out_degrees(), default={"out_degree": 0})
    active = Graph(with_out, graph.edges).subgraph(
        vertex_pred=(F.col("out_degree") > 0) & (F.col("age") >= ADULT_AGE)
    )
    return active.vertices.agg(F.count(F.lit(1)).alias("vertices"))


def aggregate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = load_linked_members(spark, data_dir)
    received = graph.aggregate_messages(
        message={"one": F.lit(1), "age": F.col("src_age")},
        merge={"messages": F.count(F.lit(1)), "age_sum": F.sum(F.col("age").cast("bigint"))},
        sender_attrs=["age"],
    )
    return _as_members(received).select("member_id", "messages", "age_sum")


def oldest_follower(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = load_saved_graph(spark, data_dir)
    joined = graph.vertices.select("id", "name").join(follower_stats(graph), "id", "left")
    return _as_members(joined).select(
        "member_id", "name", "oldest_follower_id", "oldest_follower_name", "oldest_follower_age"
    )


def average_follower_age(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = load_saved_graph(spark, data_dir)
    means = graph.aggregate_messages(
        message={"age": F.col("src_age")}, merge={"mean_follower_age": F.avg("age")}, sender_attrs=["age"]
    )
    joined = graph.vertices.select("id", "name").join(means, "id", "left")
    return _as_members(joined).select("member_id", "name", "mean_follower_age")


def follower_age_gaps(graph: Graph) -> DataFrame:
    """Per member of known age followed by someone of known age: how many
    such follow edges there are and the mean of (own age - follower age)
    over them.  Parallel edges each count, as in the follower mean."""
    received = graph.aggregate_messages(
        message={"age": F.col("src_age")},
        merge={"aged_followers": F.count("age"), "mean_follower_age": F.avg("age")},
        sender_attrs=["age"],
    ).filter(F.col("aged_followers") > 0)
    joined = graph.vertices.filter(F.col("age").isNotNull()).join(received, "id")
    return _as_members(joined).select(
        "member_id", "name", "age", "aged_followers",
        (F.col("age") - F.col("mean_follower_age")).alias("mean_age_gap"),
    )


def follower_age_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return follower_age_gaps(load_saved_graph(spark, data_dir))


def follower_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return follower_profile_table(load_saved_graph(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks = delta_pagerank(load_graph(spark, data_dir), Scratch(spark, "pagerank"), tol=PAGERANK_TOL,
                           reset=RESET_PROBABILITY)
    return _as_members(ranks)


def pagerank_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks = delta_pagerank(load_graph(spark, data_dir), Scratch(spark, "pagerank-normalized"), tol=PAGERANK_TOL,
                           reset=RESET_PROBABILITY, normalize=True)
    return _as_members(ranks)


def pagerank_fixed_point(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks = fixed_point_pagerank(load_graph(spark, data_dir), Scratch(spark, "pagerank-fixed-point"),
                                 rel_error=0.01, reset=RESET_PROBABILITY)
    return _as_members(ranks)


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours, triangles and local clustering coefficient of every member."""
    graph = load_graph(spark, data_dir)
    found = count_triangles(graph.edges, Scratch(spark, "triangles"))
    counts = graph.outer_join_vertices(found, {"neighbours": 0, "triangles": 0})
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return _as_members(counts).select(
        "member_id", "neighbours", "triangles", F.when(F.col("neighbours") > 1, F.col("triangles") / pairs).alias("clustering"))


def hops_to_most_followed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follows on the shortest way from each member to the most-followed ones."""
    follows = load(spark, data_dir, "follows")
    followers = follows.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct().groupBy("dst").count()
    top = followers.orderBy(F.col("count").desc(), "dst").limit(LANDMARKS).collect()
    hops = hops_to(follows, [row.dst for row in top], Scratch(spark, "hops"))
    return _as_members(hops).withColumnRenamed("target", "landmark_id")


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each member sits in the follows graph, direction ignored: the
    greatest k for which it belongs to a set whose members each have k
    neighbours in the set."""
    graph = load_graph(spark, data_dir)
    cores = deepest_cores(graph.edges, Scratch(spark, "cores"))
    return _as_members(graph.outer_join_vertices(cores, {"core": 0})).select("member_id", "core")


def follow_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between two members whose loss would split a connected group, and
    how many members the smaller part would have."""
    follows = load(spark, data_dir, "follows").filter(F.col("src") != F.col("dst"))
    links = follows.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    return bridges(links, Scratch(spark, "bridges")).select(F.col("a").alias("member_a"), F.col("b").alias("member_b"), "cut_off")


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_members(weak_components(load_graph(spark, data_dir), Scratch(spark, "connected-components")))


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_members(strong_components(load_graph(spark, data_dir), Scratch(spark, "strong-components")))


def cohort_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_component_table(load_linked_members(spark, data_dir), Scratch(spark, "cohort-components"))


def mutual_pairs(graph: Graph) -> DataFrame:
    """``member_a < member_b`` pairs that follow each other, with both names.

    Parallel edges and self-loops are ignored.  The join is on the pair of
    endpoints, so a heavily followed member does not concentrate work.
    """
    edges = graph.edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    pairs = edges.filter(F.col("src") < F.col("dst")).join(back, ["src", "dst"], "left_semi")
    names = graph.vertices.select("id", "name")
    return (
        pairs.join(names.select(F.col("id").alias("src"), F.col("name").alias("name_a")), "src", "left")
        .join(names.select(F.col("id").alias("dst"), F.col("name").alias("name_b")), "dst", "left")
        .select(F.col("src").alias("member_a"), "name_a", F.col("dst").alias("member_b"), "name_b")
    )


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return mutual_pairs(load_saved_graph(spark, data_dir))


def follow_back_rates(graph: Graph) -> DataFrame:
    """``member_id, name, followers, followed_back, follow_back_rate`` per
    member with at least one follower: how many distinct members follow it,
    how many of those it follows in return, and that count as a share.
    Parallel edges and self-loops are ignored.

    Each follow edge learns whether its reverse exists through a join keyed
    by the pair of endpoints, so a heavily followed member does not gather
    its followers in one task; the per-member counts are then combined
    map-side before their shuffle.
    """
    edges = graph.edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("_back"))
    marked = edges.join(back, ["src", "dst"], "left")
    counts = marked.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("followers"), F.count("_back").alias("followed_back")
    )
    named = counts.join(graph.vertices.select("id", "name"), "id", "left")
    return _as_members(named).select(
        "member_id", "name", "followers", "followed_back",
        (F.col("followed_back") / F.col("followers")).alias("follow_back_rate"),
    )


def follow_back_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_back_rates(load_graph(spark, data_dir))


def top_followed_by_age(graph: Graph, k: int = TOP_PER_AGE) -> DataFrame:
    """Per age, the ``k`` members with the most followers (ties to the lower
    id), ranked from 1.  Members nobody follows are left out; a null age is
    a group of its own.

    Follower counts are combined map-side before their shuffle, and the
    ``rank <= k`` filter over a row-number window lets Spark keep only the
    top ``k`` per age in every task before the rows move, so one very common
    age sends at most ``k`` rows per task to its final sort.
    """
    counts = graph.in_degrees()
    ranked = counts.join(graph.vertices.select("id", "name", "age"), "id").withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("age").orderBy(F.col("in_degree").desc(), F.col("id").asc())),
    )
    return ranked.filter(F.col("rank") <= k).select(
        "age", "rank", F.col("id").alias("member_id"), "name", F.col("in_degree").alias("followers")
    )


def top_followed_per_age(spark: SparkSession, data_dir: str, k: int = TOP_PER_AGE) -> DataFrame:
    return top_followed_by_age(load_graph(spark, data_dir), k)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "members").select(F.col("member_id").alias("id"), "name")


def swap_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "follows").select(F.col("dst").alias("key"), F.col("src").alias("value"))


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    follows = load(spark, data_dir, "follows")
    members = load(spark, data_dir, "members").select(F.col("member_id").alias("src"), "name", "age")
    return follows.join(members, "src", "inner").select("src", "dst", "weight", "name", "age")


def join_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = Graph(load(spark, data_dir, "members").select(F.col("member_id").alias("id")), load(spark, data_dir, "follows"))
    paired = graph.in_degrees().join(graph.out_degrees(), "id", "full")
    return _as_members(paired).select("member_id", "in_degree", "out_degree")


def group_values_having(spark: SparkSession, data_dir: str, min_size: int = 1) -> DataFrame:
    follows = load(spark, data_dir, "follows")
    grouped = follows.groupBy(F.col("dst").alias("member_id")).agg(F.array_sort(F.collect_list("src")).alias("followers"))
    return grouped.filter(F.size("followers") >= min_size)


def string_agg_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    members = load(spark, data_dir, "members")
    return members.groupBy("age").agg(
        F.array_join(F.array_sort(F.collect_set("member_id")).cast("array<string>"), ",").alias("members")
    )


def sort_by_key_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    follows = load(spark, data_dir, "follows")
    counts = follows.groupBy(F.col("dst").alias("member_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return with_position(counts, [F.col("in_degree").desc(), F.col("member_id").asc()], Scratch(spark, "sort-by-key"))


def sort_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    members = load(spark, data_dir, "members").select("member_id", "name", "age")
    order = [F.col("age").asc_nulls_first(), F.col("member_id").asc(), F.col("name").asc_nulls_first()]
    return with_position(members, order, Scratch(spark, "sort-by-value"))


def format_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    members = load(spark, data_dir, "members")
    return members.select("member_id", format_sentence("name", "is", "age").alias("sentence"))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    scratch = Scratch(spark, "csv-sink")
    path = write_csv(load(spark, data_dir, "members").select("member_id", "name", "age"), scratch.path("members"))
    return read_csv(spark, path, "member_id BIGINT, name STRING, age INT")


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL.

VERTICES_SQL = """
SELECT member_id,
       first(name ORDER BY name ASC NULLS FIRST, age ASC NULLS FIRST) AS name,
       first(age ORDER BY name ASC NULLS FIRST, age ASC NULLS FIRST) AS age
FROM members GROUP BY member_id
UNION ALL
SELECT id, NULL::VARCHAR, NULL::INTEGER
FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows)
WHERE id NOT IN (SELECT member_id FROM members)
"""

_V = f"(WITH v AS ({VERTICES_SQL}) SELECT * FROM v)"

_DEGREES = (
    "(SELECT id, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree FROM "
    "(SELECT dst AS id, 1 AS i, 0 AS o FROM follows UNION ALL SELECT src, 0, 1 FROM follows) GROUP BY id)"
)

GRAPH_VERTICES_SQL = f"SELECT member_id, name, age FROM {_V}"

OLDER_VERTICES_SQL = f"SELECT member_id, name, age FROM {_V} WHERE age > 30"

_TRIPLETS = (
    "SELECT f.src, s.name AS src_name, s.age AS src_age, f.dst, d.name AS dst_name, d.age AS dst_age, f.weight "
    f"FROM follows f JOIN {_V} s ON s.member_id = f.src JOIN {_V} d ON d.member_id = f.dst"
)

TRIPLETS_SQL = _TRIPLETS

HEAVY_TRIPLETS_SQL = _TRIPLETS + " WHERE f.weight > 5"

IN_DEGREES_SQL = "SELECT dst AS member_id, count(*)::BIGINT AS in_degree FROM follows GROUP BY dst"

OUT_DEGREES_SQL = "SELECT src AS member_id, count(*)::BIGINT AS out_degree FROM follows GROUP BY src"

ZEROED_VERTICES_SQL = f"SELECT member_id, name, age, 0::INTEGER AS in_deg, 0::INTEGER AS out_deg FROM {_V}"

VERTEX_OUT_DEGREE_SQL = (
    "SELECT v.member_id, v.name, v.age, coalesce(d.out_degree, 0)::BIGINT AS out_degree "
    f"FROM {_V} v LEFT JOIN {_DEGREES} d ON d.id = v.member_id"
)

DEGREE_PROFILE_SQL = (
    "SELECT v.member_id, v.name, v.age, coalesce(d.in_degree, 0)::BIGINT AS in_degree, "
    "coalesce(d.out_degree, 0)::BIGINT AS out_degree "
    f"FROM {_V} v LEFT JOIN {_DEGREES} d ON d.id = v.member_id"
)

BALANCED_VERTICES_SQL = (
    f"SELECT member_id, name, in_degree AS degree FROM ({DEGREE_PROFILE_SQL}) WHERE in_degree = out_degree"
)

HEAVY_ADULT_EDGES_SQL = (
    f"SELECT f.src, f.dst, f.weight FROM follows f WHERE f.weight > 5 "
    f"AND f.src IN (SELECT member_id FROM {_V} WHERE age >= 30) "
    f"AND f.dst IN (SELECT member_id FROM {_V} WHERE age >= 30)"
)

ACTIVE_ADULT_COUNT_SQL = (
    f"SELECT count(*)::BIGINT AS vertices FROM ({DEGREE_PROFILE_SQL}) WHERE out_degree > 0 AND age >= 30"
)

AGE_MESSAGES_SQL = (
    "SELECT f.dst AS member_id, count(*)::BIGINT AS messages, sum(s.age)::BIGINT AS age_sum "
    f"FROM follows f JOIN {_V} s ON s.member_id = f.src GROUP BY f.dst"
)

_FOLLOWER_STATS = (
    "(SELECT f.dst AS id, avg(s.age) AS mean_follower_age, "
    "arg_min(f.src, (-s.age, f.src)) FILTER (WHERE s.age IS NOT NULL) AS oldest_follower_id "
    f"FROM follows f JOIN {_V} s ON s.member_id = f.src GROUP BY f.dst)"
)

OLDEST_FOLLOWER_SQL = (
    "SELECT v.member_id, v.name, st.oldest_follower_id, o.name AS oldest_follower_name, o.age AS oldest_follower_age "
    f"FROM {_V} v LEFT JOIN {_FOLLOWER_STATS} st ON st.id = v.member_id "
    f"LEFT JOIN {_V} o ON o.member_id = st.oldest_follower_id"
)

MEAN_FOLLOWER_AGE_SQL = (
    "SELECT v.member_id, v.name, st.mean_follower_age "
    f"FROM {_V} v LEFT JOIN {_FOLLOWER_STATS} st ON st.id = v.member_id"
)

FOLLOWER_PROFILE_SQL = (
    "SELECT v.member_id, v.name, v.age, coalesce(d.in_degree, 0)::BIGINT AS in_degree, "
    "coalesce(d.out_degree, 0)::BIGINT AS out_degree, st.oldest_follower_id, o.name AS oldest_follower_name, "
    "st.mean_follower_age "
    f"FROM {_V} v LEFT JOIN {_DEGREES} d ON d.id = v.member_id "
    f"LEFT JOIN {_FOLLOWER_STATS} st ON st.id = v.member_id "
    f"LEFT JOIN {_V} o ON o.member_id = st.oldest_follower_id"
)

PROJECT_MEMBERS_SQL = "SELECT member_id AS id, name FROM members"

SWAPPED_FOLLOWS_SQL = "SELECT dst AS key, src AS value FROM follows"

FOLLOWER_ATTRIBUTES_SQL = (
    "SELECT f.src, f.dst, f.weight, m.name, m.age FROM follows f JOIN members m ON m.member_id = f.src"
)

IN_OUT_PAIRS_SQL = (
    "SELECT coalesce(i.id, o.id) AS member_id, i.n AS in_degree, o.n AS out_degree FROM "
    "(SELECT dst AS id, count(*)::BIGINT AS n FROM follows GROUP BY dst) i FULL OUTER JOIN "
    "(SELECT src AS id, count(*)::BIGINT AS n FROM follows GROUP BY src) o ON i.id = o.id"
)

FOLLOWER_LISTS_SQL = "SELECT dst AS member_id, list_sort(list(src)) AS followers FROM follows GROUP BY dst"

MEMBERS_BY_AGE_SQL = (
    "SELECT age, array_to_string(list_sort(list(DISTINCT member_id))::VARCHAR[], ',') AS members "
    "FROM members GROUP BY age"
)

FOLLOWED_ORDER_SQL = (
    "SELECT member_id, in_degree, row_number() OVER (ORDER BY in_degree DESC, member_id ASC) AS position "
    "FROM (SELECT dst AS member_id, count(*)::BIGINT AS in_degree FROM follows GROUP BY dst)"
)

MEMBER_SENTENCES_SQL = (
    "SELECT member_id, coalesce(name, 'null') || ' is ' || coalesce(age::VARCHAR, 'null') AS sentence FROM members"
)

MEMBERS_CSV_SQL = "SELECT member_id, name, age FROM members"

MEMBER_AGE_ORDER_SQL = (
    "SELECT member_id, name, age, "
    "row_number() OVER (ORDER BY age ASC NULLS FIRST, member_id ASC, name ASC NULLS FIRST) AS position FROM members"
)

MUTUAL_FOLLOWS_SQL = (
    "SELECT p.src AS member_a, a.name AS name_a, p.dst AS member_b, b.name AS name_b FROM "
    "(SELECT DISTINCT f.src, f.dst FROM follows f JOIN follows g ON g.src = f.dst AND g.dst = f.src "
    f"WHERE f.src < f.dst) p JOIN {_V} a ON a.member_id = p.src JOIN {_V} b ON b.member_id = p.dst"
)

TOP_FOLLOWED_PER_AGE_SQL = (
    "SELECT age, rank, member_id, name, followers FROM (SELECT v.age, v.member_id, v.name, d.n AS followers, "
    "row_number() OVER (PARTITION BY v.age ORDER BY d.n DESC, v.member_id ASC) AS rank "
    f"FROM (SELECT dst, count(*)::BIGINT AS n FROM follows GROUP BY dst) d JOIN {_V} v ON v.member_id = d.dst) "
    "WHERE rank <= 3"
)

FOLLOWER_AGE_GAP_SQL = (
    "SELECT v.member_id, v.name, v.age, count(f.age)::BIGINT AS aged_followers, "
    f"avg(v.age - f.age) AS mean_age_gap FROM follows e JOIN {_V} v ON v.member_id = e.dst "
    f"JOIN {_V} f ON f.member_id = e.src WHERE v.age IS NOT NULL AND f.age IS NOT NULL "
    "GROUP BY v.member_id, v.name, v.age"
)

FOLLOW_BACK_RATE_SQL = (
    "WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst) "
    "SELECT e.dst AS member_id, v.name, count(*)::BIGINT AS followers, count(b.src)::BIGINT AS followed_back, "
    "count(b.src)::DOUBLE / count(*) AS follow_back_rate "
    f"FROM e LEFT JOIN e b ON b.src = e.dst AND b.dst = e.src LEFT JOIN {_V} v ON v.member_id = e.dst "
    "GROUP BY e.dst, v.name"
)

TRIANGLE_COUNTS_SQL = """
WITH near AS (SELECT src AS a, dst AS b FROM follows WHERE src <> dst UNION SELECT dst, src FROM follows WHERE src <> dst),
ids AS (SELECT member_id AS id FROM members UNION SELECT src FROM follows UNION SELECT dst FROM follows),
n AS (SELECT a AS id, count(*) AS n FROM near GROUP BY a),
t AS (SELECT x.a AS id, count(*) AS t FROM near x JOIN near y ON y.a = x.b JOIN near z ON z.a = y.b AND z.b = x.a
      WHERE x.b < y.b GROUP BY x.a)
SELECT id AS member_id, coalesce(n, 0)::BIGINT AS neighbours, coalesce(t, 0)::BIGINT AS triangles,
       CASE WHEN n > 1 THEN coalesce(t, 0) / (n * (n - 1) / 2) END AS clustering
FROM ids LEFT JOIN n USING (id) LEFT JOIN t USING (id)
"""

HOPS_TO_MOST_FOLLOWED_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
top AS (SELECT dst FROM e GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 5),
walk(member_id, landmark_id, hops) USING KEY (member_id, landmark_id) AS (
  SELECT dst, dst, 0::BIGINT FROM top
  UNION
  SELECT e.src, w.landmark_id, min(w.hops) + 1 FROM walk w JOIN e ON e.dst = w.member_id
  WHERE NOT EXISTS (FROM recurring.walk r WHERE r.member_id = e.src AND r.landmark_id = w.landmark_id)
  GROUP BY e.src, w.landmark_id)
SELECT member_id, landmark_id, hops FROM walk
"""

SIMILAR_FOLLOWINGS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
s AS (SELECT src, count(*) AS n FROM e GROUP BY src HAVING count(*) >= 3),
c AS (SELECT a.src AS a, b.src AS b, count(*) AS common FROM e a JOIN e b ON a.dst = b.dst AND a.src < b.src GROUP BY 1, 2)
SELECT a AS member_a, b AS member_b, common::BIGINT AS common, common / (x.n + y.n - common) AS similarity
FROM c JOIN s x ON x.src = a JOIN s y ON y.src = b WHERE 2 * common >= x.n + y.n - common
"""
