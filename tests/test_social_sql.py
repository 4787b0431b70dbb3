import os

import pytest

from tests.sql_check import assert_same, connect
from weft.plans import social


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [
    (social.graph_from_tables, social.GRAPH_VERTICES_SQL),
    (social.filter_vertices, social.OLDER_VERTICES_SQL),
    (social.triplets, social.TRIPLETS_SQL),
    (social.filter_triplets, social.HEAVY_TRIPLETS_SQL),
    (social.in_degrees, social.IN_DEGREES_SQL),
    (social.out_degrees, social.OUT_DEGREES_SQL),
    (social.map_vertices, social.ZEROED_VERTICES_SQL),
    (social.outer_join_vertices, social.VERTEX_OUT_DEGREE_SQL),
    (social.degree_profile, social.DEGREE_PROFILE_SQL),
    (social.balanced_vertices, social.BALANCED_VERTICES_SQL),
    (social.subgraph, social.HEAVY_ADULT_EDGES_SQL),
    (social.vertex_count, social.ACTIVE_ADULT_COUNT_SQL),
    (social.aggregate_messages, social.AGE_MESSAGES_SQL),
    (social.oldest_follower, social.OLDEST_FOLLOWER_SQL),
    (social.average_follower_age, social.MEAN_FOLLOWER_AGE_SQL),
    (social.follower_profile, social.FOLLOWER_PROFILE_SQL),
    (social.project_columns, social.PROJECT_MEMBERS_SQL),
    (social.swap_key_value, social.SWAPPED_FOLLOWS_SQL),
    (social.join_inner, social.FOLLOWER_ATTRIBUTES_SQL),
    (social.join_full_outer, social.IN_OUT_PAIRS_SQL),
    (social.group_values_having, social.FOLLOWER_LISTS_SQL),
    (social.string_agg_by_key, social.MEMBERS_BY_AGE_SQL),
    (social.sort_by_key_desc, social.FOLLOWED_ORDER_SQL),
    (social.sort_by_value, social.MEMBER_AGE_ORDER_SQL),
    (social.format_rows, social.MEMBER_SENTENCES_SQL),
    (social.csv_sink, social.MEMBERS_CSV_SQL),
    (social.mutual_follows, social.MUTUAL_FOLLOWS_SQL),
    (social.top_followed_per_age, social.TOP_FOLLOWED_PER_AGE_SQL),
    (social.follower_age_gap, social.FOLLOWER_AGE_GAP_SQL),
    (social.follow_back_rate, social.FOLLOW_BACK_RATE_SQL),
])
def test_social_queries_match_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same(query(spark, data_dir), connect(data_dir), sql)
