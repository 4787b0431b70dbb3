"""Text operators against plain Python over small tables made up for the test."""

import collections
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from weft.llm import decontaminate, line_dedup, packing, quality, simhash, substring_dedup, textops, toxicity
from weft.llm.suffix_array import permuted_common_prefixes, suffix_array
from weft.storage import Scratch

SCHEMA = "doc_id long, text string, n_lines string, score string, _id int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["Éa", "the", "And", "of", "ß", "reed", "x" * 30, "<|endoftext|>", "it's", "12"]
    lines = [" ".join(rng.choices(words, k=rng.randint(4, 30))) for _ in range(60)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 9)))) for i in range(60)]
    rows += [(100 + i, rows[3][1] + " one more" * (i % 3)) for i in range(8)]
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "A"), (None, rows[5][1]), (204, "a  b \n c  d "), (3, rows[3][1])]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns whose names clash with those that the operators add.
    return spark.createDataFrame([(i, t, "n", "s", 7) for i, t in texts], SCHEMA).repartition(5).cache()


def test_lines_stay_in_the_last_document(spark, docs, texts):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))

    held = collections.defaultdict(set)
    for i, t in texts:
        for line in (t or "").split("\n"):
            held[key(line)].add(-1 if i is None else i)
    expected = []
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == i]
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = line_dedup.drop_common_lines(docs, Scratch(spark, "t"))
    assert got.columns == ["doc_id", "text", "score", "_id", "n_lines", "n_dropped"]
    found = [(r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in got.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def brute_fingerprint(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in lower.replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    prints = {(i, t): brute_fingerprint(t) for i, t in texts}
    rows = simhash.near_duplicate_groups(docs, Scratch(spark, "t")).collect()
    assert sorted((str(r.id), r.fingerprint & (1 << 64) - 1) for r in rows) == sorted((str(i), prints[i, t]) for i, t in texts)
    values = sorted(set(prints.values()))
    group = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    least = {}
    for (i, _), v in prints.items():
        if i is not None:
            least[group[v]] = min(i, least.get(group[v], i))
    assert all(r.component == least[group[r.fingerprint & (1 << 64) - 1]] for r in rows)
    assert simhash.keep_one_of_each_group(docs, Scratch(spark, "t")).count() == len(set(group.values()))


def test_crowded_blocks_lose_no_link(spark):
    rng = random.Random(1)
    values = {0}
    while len(values) < 300:  # one ball of fingerprints, each near another
        values.add(rng.choice(sorted(values)) ^ 1 << rng.randrange(12) ^ 1 << rng.randrange(12))
    values |= {1 << 40 | 1 << 41 | 1 << 42 | 1 << 50}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), Scratch(spark, "t")).collect()
    assert all((r.src ^ r.dst).bit_count() <= 2 for r in links)
    seen, todo, near = {0}, [0], collections.defaultdict(set)
    for r in links:
        near[r.src].add(r.dst)
        near[r.dst].add(r.src)
    while todo:
        for v in near[todo.pop()] - seen:
            seen.add(v)
            todo.append(v)
    assert len(seen) == 300


def test_repeated_strings_go(spark, docs, texts):
    length, seen = 40, collections.Counter()
    for _, t in texts:
        b = (t or "").encode()
        seen.update(b[j:j + length] for j in range(len(b) - length + 1))
    expected = []
    for i, t in texts:
        b = (t or "").encode()
        gone = [False] * len(b)
        for j in range(len(b) - length + 1):
            if seen[b[j:j + length]] > 1:
                gone[j:j + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        expected.append((str(i), len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)))
    for crowd in (16_384, 2):  # by suffix arrays, and string by string
        substring_dedup.SHARD_CONTEXTS, before = crowd, substring_dedup.SHARD_CONTEXTS
        rows = substring_dedup.cut_repeated_strings(docs, Scratch(spark, "t"), length=length).collect()
        substring_dedup.SHARD_CONTEXTS = before
        assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows) == sorted(expected)


def test_near_copies_keep_what_differs(spark):
    rng, length = random.Random(8), 200
    base = "".join(rng.choices("abcdefgh ", k=4000))
    rows = []
    for i in range(60):  # copies with single letters changed
        text = list(base[rng.randrange(500):rng.randrange(2500, 4000)])
        for _ in range(rng.randrange(12)):
            text[rng.randrange(len(text))] = rng.choice("xyz")
        rows.append((i, "".join(text), 7))
    seen = collections.Counter(t[j:j + length] for _, t, _ in rows for j in range(len(t) - length + 1))
    expected = {}
    for i, t, _ in rows:
        gone = np.zeros(len(t), bool)
        for j in range(len(t) - length + 1):
            if seen[t[j:j + length]] > 1:
                gone[j:j + length] = True
        expected[i] = "".join(np.array(list(t))[~gone])
    table = spark.createDataFrame(rows, "doc_id long, text string, _ranges int")
    got = substring_dedup.cut_repeated_strings(table, Scratch(spark, "t"), length=length).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in got} == expected and all(r._ranges == 7 for r in got)


def test_suffix_array_and_prefixes():
    rng = np.random.default_rng(0)
    for n in (1, 2, 7, 60, 300):
        for letters in (1, 2, 4):
            text = rng.integers(97, 97 + letters, n).astype(np.uint8)
            raw, order = text.tobytes(), suffix_array(text)
            assert order.tolist() == sorted(range(n), key=lambda i: raw[i:])
            shared = permuted_common_prefixes(text, order, 10 ** 6)
            for a, b in zip(order[1:].tolist(), order[:-1].tolist()):
                assert shared[a] == len(os.path.commonprefix([raw[a:], raw[b:]]))


def test_packing_places_every_token_once(spark, docs, texts):
    from tokenizers import Tokenizer

    path, size = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 64
    tokenizer = Tokenizer.from_file(path)
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for _, t in texts]
    expected = sorted((str(i), s, len(x[s:s + size]), zlib.crc32(x[s:s + size].tobytes())) for (i, _), x in zip(texts, ids)
                      for s in range(0, len(x), size))
    rows = packing.pack_documents(docs, path, Scratch(spark, "t"), size=size).collect()
    assert sorted((str(r.doc_id), r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= size
    # As many windows as plain best-fit decreasing needs.
    room = []
    for n in sorted((n for _, _, n, _ in expected), reverse=True):
        fits = [r for r in room if r >= n]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else size) - n)
    assert len(sequences) == len(room)


def test_items_are_found_inside_long_documents(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [" ".join(word() for _ in range(n)) for n in (3, 5, 14, 40, 90)]
    filler = lambda n: " ".join(word() for _ in range(n))
    rows = [(k, f"{filler(3000)}\n{item.upper()} {filler(500)}") for k, item in enumerate(items)]
    half = items[3].split(" ")
    rows += [(10, filler(50) + " " + " ".join(half[:20])), (11, filler(80)), (12, None), (13, ""), (14, " ".join(half[:36]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (9, None), (3, items[3])], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontaminate.find_items(docs, bench).collect()}
    assert found == {(0, 0): 1, (1, 1): 1, (2, 2): 1, (3, 3): 1, (4, 4): 1, (14, 3): 32 / 36}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()} == {10, 11, 12, 13}
    short = spark.createDataFrame([(1, "Xy"), (2, "one Two"), (3, "a b c d"), (4, " "), (5, "xy")], "item_id long, text string")
    texts = spark.createDataFrame([(1, "is xy here"), (2, "one\ntwo"), (3, "two one"), (4, "a b c"), (5, "x a B c d"), (6, None)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_items(texts, short).collect()} == {(1, 1), (1, 5), (2, 2), (5, 3)}
    assert decontaminate.find_items(docs, bench.limit(0)).count() == 0


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(2)
    plain = lambda: " ".join("".join(rng.choices("aeiourst", k=rng.randint(2, 8))) for _ in range(60)).capitalize() + "."
    junk = lambda: " ".join(rng.choices(["BUY!!!", "$$$", "###", "NOW***"], k=50))
    rows = [(i, junk() if i % 5 == 0 else plain() + (" You meanword." if i % 7 == 0 else "")) for i in range(900)]
    docs = spark.createDataFrame([*rows, (None, None), (5000, "")], "doc_id long, text string")
    good = docs.filter("doc_id < 600 and doc_id % 5 != 0").select("doc_id")
    model = quality.fit_quality(docs, good, steps=1500)
    assert 0.65 < model.prior < 0.95
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert len(scores) == 902 and all((scores[i] >= 0.3) == (i % 5 != 0) for i in range(600, 900))
    labels = docs.filter("doc_id < 600").select("doc_id", (F.col("text").contains("meanword")).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.7) == ("meanword" in t) for i, t in rows[600:])
    assert quality.fit_quality(docs, good.limit(0)) is None and toxicity.fit_toxicity(docs, labels.limit(0)) is None


def test_pairs_of_neutral_words_decide(spark):
    # Made up: each word is in half of the toxic texts and half of the others.
    rng = random.Random(6)
    filler = ["".join(rng.choices("aeiourst", k=5)) for _ in range(300)]
    rows = []
    for i in range(3000):
        one, other = rng.randrange(2), rng.randrange(2)
        words = [("these", "those")[one], ("people", "tables")[other], *rng.choices(filler, k=30)]
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(one == other)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.filter("doc_id < 2000").select("doc_id", "toxic"))
    right = lambda: docs.filter("doc_id >= 2000").count() - toxicity.score_toxicity(docs.filter("doc_id >= 2000"), model).filter(
        "(score >= 0.5) != (toxic = 1)").count()
    assert right() >= 900
    model.vectors[:] = 0  # what is left adds the words up
    assert right() <= 600


def test_share_of_good_texts(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("aeiourst", k=rng.randint(2, 8))) for _ in range(500)]
    # Made up: good and bad texts differ only in how often they repeat themselves, so some look alike.
    text = lambda good: " ".join(rng.choices(words, k=80) if good else rng.choices(words[:60], k=rng.randint(20, 120)))
    kinds = [rng.random() < 0.8 for _ in range(1200)]
    docs = spark.createDataFrame([(i, text(g)) for i, g in enumerate(kinds)], "doc_id long, text string")
    good = docs.filter(F.col("doc_id").isin([i for i, g in enumerate(kinds) if g and i % 3])).select("doc_id")
    model = quality.fit_quality(docs, good)
    assert abs(model.prior - sum(kinds) / 1200) <= 0.1
    kept = {r.doc_id for r in quality.keep_good(docs, model, 0.3).collect()}
    unseen = [i for i, g in enumerate(kinds) if g and not i % 3]
    assert len(kept & set(unseen)) >= 0.9 * len(unseen)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert line_dedup.drop_common_lines(none, Scratch(spark, "t")).count() == 0
    assert simhash.near_duplicate_groups(none, Scratch(spark, "t")).count() == 0
    assert substring_dedup.cut_repeated_strings(none, Scratch(spark, "t")).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.pack_documents(none, path, Scratch(spark, "t")).count() == 0


def test_blocks_keep_rows_apart():
    column = pa.array(["ab c", None, "", "c", " d"]).slice(0, 5)
    words = []
    for block in textops.blocks(column, 3):
        starts, ends, first = textops.word_spans(block)
        words += [[bytes(block.data[a:b]) for a, b in zip(starts[i:j], ends[i:j])] for i, j in zip(first, first[1:])]
    assert words == [[b"ab", b"c"], [], [], [b"c"], [b"d"]]
