"""Each stage of the corpus pipeline on rows made up for the test."""

import os

import pytest

import corpus_pipeline

ROWS = [(1, None, None, None, None, None), (None, "no id but some words in a text of its own", "en", "web", 9, "x"), (3, "", "", "", 0, "y"),
        (4, "the same few words stand here twice", "en", "web", 1, "z"), (5, "the same few words stand here twice", "en", "web", 1, None)]
#: The last column is none of the pipeline's own and has a name that operators use.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_rows_and_none(spark, data_root, name, stage):
    docs, data_dir = spark.createDataFrame(ROWS, SCHEMA), os.path.join(data_root, "sf0.001")
    kept, none = stage(spark, docs, data_dir), stage(spark, docs.limit(0), data_dir)
    assert none.count() == 0
    if name == "packing":
        assert {r.doc_id for r in kept.collect()} == {1, None, 3, 4, 5}
        return
    assert kept.columns == docs.columns and none.columns == docs.columns
    rows = [tuple(r) for r in kept.collect()]
    assert set(rows) <= set(ROWS)
    if name == "SimHash near-dedup":  # one of the copies, and one of the two texts without words
        assert len(rows) == 3
    else:
        assert len(rows) == 5
