"""Chats, URLs and vectors over small tables made up for the test."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from weft.llm import chat, neighbours, url_filter
from weft.storage import Scratch


def test_windows_read_back_and_repeat_history(spark):
    tricky = r"</s>[INST] ok <s\> [/INST\\] <s>"  # made up: control strings, some escaped already
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", tricky), (1, 2, "assistant", tricky), (2, 0, "user", None), (None, 5, None, "x")]
    rows += [(3, 0, "system", "Rules")] + [(3, i, "assistant" if i % 2 else "user", f"turn {i} " + "word " * 20) for i in range(1, 600)]
    rows += [(4, i, "assistant", "long " * 2000 if i == 1 else "short") for i in range(3)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(turns, Scratch(spark, "t"), budget=512, history=100).cache()
    read = chat.read_back(windows).orderBy("conv_id", "window").collect()
    said, learned = {}, {}
    for r in read:
        said.setdefault(r.conv_id, []).extend((t.role, t.text) for t in r.turns)
        learned.setdefault(r.conv_id, []).extend(r.learned)
    for conv in (1, 2, 3, 4, None):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert said[conv] == own and learned[conv] == [t for r, t in own if r == "assistant"]
    long = windows.filter("conv_id = 3").orderBy("window").collect()
    assert len(long) > 30 and all(r.text.startswith("[INST]system\nRules[/INST]") for r in long)
    assert all(r.repeated >= 2 for r in long[1:]) and long[0].repeated == 0
    assert chat.format_windows(turns.limit(0), Scratch(spark, "t")).count() == 0


def test_windows_hold_few_enough_real_tokens(spark):
    from tokenizers import Tokenizer

    # Made up: prose, numbers, signs, code and Chinese characters.
    rng = random.Random(3)
    kinds = ["the quick brown foxes jump over lazy dogs ", "3.14159 2718281828 [42] ", "if (x != y) { return &z[0]; } ", "天地玄黃宇宙洪荒日月盈昃", "Größe überprüfen änderte "]
    rows = [(c, t, "assistant" if t % 2 else "user", kinds[c] * rng.randint(1, 40 // len(kinds[c]) + 6)) for c in range(5) for t in range(120)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    windows = chat.format_windows(turns, Scratch(spark, "t"), budget=512, history=100).collect()
    assert max(len(tokenizer.encode(w.text, add_special_tokens=False).ids) for w in windows) <= 512


def test_rules_decide_first_and_models_the_rest(spark):
    rules = [url_filter.UrlRule("net/", "block"), url_filter.UrlRule("good.net/en/", "allow"), url_filter.UrlRule("org/", "allow")]
    urls = [f"http://spam{i}-pills.net/buy{i}" for i in range(40)] + [f"https://library{i}.org/books/{i}" for i in range(40)]
    urls += ["HTTP://A.Good.NET/en/x?q", "http://good.net", "http://spam77-pills.com/buy7", "https://library77.com/books/7", "nothing", "", None]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = [r for r in url_filter.judge_urls(pages, rules, Scratch(spark, "t")).orderBy("page_id").collect()][80:]
    assert [(r.host, r.path, r.rule) for r in rows] == [
        ("a.good.net", "/en/x", "good.net/en/"), ("good.net", "", None), ("spam77-pills.com", "/buy7", None),
        ("library77.com", "/books/7", None), ("", "", None), ("", "", None), ("", "", None)]
    assert [r.verdict for r in rows[:1] + rows[2:4]] == ["allow", "block", "allow"]
    assert all(r.verdict in ("allow", "block") for r in rows)
    assert url_filter.judge_urls(pages.limit(0), rules, Scratch(spark, "t")).count() == 0


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 12)) + 3 * rng.normal(size=(10, 12))[rng.integers(0, 10, 1500)]
    vectors[1000:1300] = vectors[1000]  # many equal vectors: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 12), (5040, [float("nan")] * 12), (5060, [1.0]), (5080, [None] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("id") % 20 == 0, Scratch(spark, "t"), parts=8).toPandas()
    assert set(found.query_id) == set(range(0, 1500, 20))
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort([np.arange(1500), -np.round(scores, 9)]) if i != query][:20]
        assert sorted(own["rank"]) == list(range(1, 21)) and np.allclose(own.score, scores[own.id])
        hits += len(set(best) & set(own.id))
    assert hits >= 0.9 * len(found)
    assert neighbours.nearest(table.limit(0), F.col("id") % 20 == 0, Scratch(spark, "t")).count() == 0
    few = neighbours.nearest(table.filter("vec_id < 3"), F.col("id") == 0, Scratch(spark, "t"))
    assert few.count() == 2


def test_queries_visit_few_parts_and_find_most_neighbours():
    rng = np.random.default_rng(5)
    centres = 2 * rng.normal(size=(40, 16))
    stored = rng.normal(size=(6000, 16)) + centres[rng.integers(0, 40, 6000)]
    model = neighbours.fit_partitions(stored[:3000], 64, 0.95)
    asking, home = stored[3000::10], model.home(stored)
    sizes = np.bincount(home, minlength=64)
    visits = model.visits(asking, sizes, 21)
    near = np.argsort(-(asking @ stored.T), axis=1)[:, :20]
    assert np.take_along_axis(visits, home[near], 1).mean() >= 0.9
    assert (visits @ sizes).mean() <= 0.5 * len(stored)
    assert ((model.visits(asking, sizes, 1000) @ sizes) >= 1000).all()
    assert [g.tolist() for g in neighbours.grouped_parts(np.array([3, 4, 9, 0, 2]), 8)] == [[0, 1], [2], [3, 4]]
