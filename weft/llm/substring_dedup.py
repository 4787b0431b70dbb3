"""Remove long byte strings that stand in more than one place of a corpus.

Every string of ``length`` bytes has an anchor: the place of the least hash
among its 32-byte pieces.  Equal strings have equal anchors, so only the
surroundings of anchors that occur twice need a closer look.  Surroundings
that are equal as a whole are repeated as a whole, which settles copies and
the inside of shared passages by counting hashes.  What is left, mostly the
ends of shared passages, is dealt out by anchor to shards; a suffix array of
each shard and its common prefixes show which strings occur twice.

An anchor with very many different surroundings (a phrase on a third of all
pages) would make one shard too large.  Its strings are counted one by one
by their hashes instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm import textops
from weft.llm.suffix_array import permuted_common_prefixes, suffix_array
from weft.storage import Scratch

_PIECE = 32
#: Bytes of a shard, about, and different surroundings of an anchor in one.
SHARD_BYTES, SHARD_CONTEXTS = 4 << 20, 16_384
_PLACE_BITS = np.uint64(31)


def _anchors(block: textops.Block, length: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive strings with one anchor: row, first start in the
    row, number of starts, hash of the anchor, hash of all their bytes."""
    size = len(block.data)
    row_starts = np.maximum(np.diff(block.bounds) - length + 1, 0)
    if not row_starts.any():
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = textops.SubstringHashes(block.data)
    places = np.arange(size - _PIECE + 1)
    pieces = hashes.of(places, places + _PIECE)
    # Least hash in each window, the leftmost of equal ones: the place is in the low bits.
    window = length - _PIECE + 1
    keys = np.full(-(-len(pieces) // window) * window, np.iinfo(np.uint64).max)
    keys[:len(pieces)] = (pieces >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
    grid = keys.reshape(-1, window)
    until = np.minimum.accumulate(grid, axis=1).ravel()
    onwards = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    first = np.concatenate([[0], np.cumsum(row_starts)])
    row = np.repeat(np.arange(block.rows), row_starts)
    starts = np.arange(first[-1]) + (block.bounds[:-1] - first[:-1])[row]
    anchor = (np.minimum(onwards[starts], until[starts + window - 1]) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    run = np.flatnonzero(new)
    count = np.diff(np.append(run, len(starts)))
    begin = starts[run]
    return row[run], begin - block.bounds[row[run]], count, pieces[anchor[run]], hashes.of(begin, begin + count + length - 1)


def _find_anchors(docs: DataFrame, length: int) -> DataFrame:
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in textops.blocks(batch.column(2)):
                row, start, count, anchor, content = _anchors(block, length)
                if len(row):
                    own = pa.array(row + block.first)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(own), batch.column(1).take(own), pa.array(start.astype(np.int32)),
                        pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                    ], ["id", "body", "start", "count", "anchor", "content"])

    return docs.mapInArrow(run, f"id {kind}, body long, start int, count int, anchor long, content long")


def _repeated_in_shard(key: tuple, contexts: pa.Table, length: int) -> pa.Table:
    """Ranges of starts of repeated strings in the contexts that are alone."""
    texts = contexts["bytes"].combine_chunks()
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    text = np.full(begins[-1], 0xFF, np.uint8)  # between texts: no UTF-8 text has this byte
    inside = np.ones(len(text), bool)
    inside[begins[1:] - 1] = False
    text[inside] = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    suffixes = suffix_array(text)
    shared = permuted_common_prefixes(text, suffixes, length)[suffixes] >= length
    repeated = np.zeros(len(text) + 1, bool)
    repeated[suffixes] = shared | np.append(shared[1:], False)
    starts = contexts["start"].to_numpy()
    # Only the strings that a context holds whole count; none reaches over its end.
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    place = np.arange(len(text)) - begins[owner]
    alone = contexts["alone"].to_numpy(zero_copy_only=False).astype(bool)
    repeated = repeated[:-1] & (place < sizes[owner] - length + 1) & alone[owner]
    edges = np.diff(np.concatenate([[0], repeated, [0]]).astype(np.int8))
    low, high = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    own = owner[low]
    return pa.table({
        "id": contexts["id"].combine_chunks().take(pa.array(own)), "body": contexts["body"].combine_chunks().take(pa.array(own)),
        "start": pa.array((starts[own] + place[low]).astype(np.int32)), "count": pa.array((high - low).astype(np.int32)),
    })


def repeated_starts(docs: DataFrame, scratch: Scratch, length: int) -> DataFrame:
    """``(id, body, start, count)`` from rows of ``(id, body, text)``: ranges
    of starts, in bytes, of strings that also start elsewhere."""
    kind = docs.schema["id"].dataType.simpleString()
    anchors = scratch.save(_find_anchors(docs, length), "anchors")
    # Saved, so that both sides of the join are dealt out anew and a hot anchor can be split.
    twice = scratch.save(anchors.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("content") == F.max("content")).alias("alike")
    ).filter("n > 1").select("anchor", "alike"), "repeated-anchors")
    shared = scratch.save(anchors.join(twice, "anchor"), "shared-anchors")
    scratch.drop("anchors")
    ranges = ["id", "body", "start", "count"]
    unlike = shared.filter("not alike")
    contents = scratch.save(unlike.groupBy("anchor", "content").agg(
        (F.count(F.lit(1)) == 1).alias("alone"), F.min(F.struct(*ranges)).alias("first")), "contents")
    copies = unlike.join(contents.filter("not alone").select("anchor", "content"), ["anchor", "content"])
    whole = shared.filter("alike").select(ranges).unionByName(copies.select(ranges))
    # One of each content goes to the shards.
    crowded = contents.groupBy("anchor").count().filter(F.col("count") > SHARD_CONTEXTS).select("anchor", F.lit(True).alias("crowded"))
    shards = 1 + (contents.agg(F.sum(F.col("first.count") + length)).first()[0] or 0) // SHARD_BYTES
    wanted = contents.join(crowded, "anchor", "left").select(
        "first.*", "alone", F.col("crowded").isNotNull().alias("crowded"), F.pmod("anchor", F.lit(shards)).alias("shard")
    ).groupBy("id", "body").agg(F.collect_list(F.struct("start", "count", "alone", "crowded", "shard")).alias("cuts"))
    texts = docs.select(F.col("id").alias("_id"), F.col("body").alias("_body"), "text")
    once = wanted.join(texts, F.col("id").eqNullSafe(F.col("_id")) & (F.col("body") == F.col("_body"))).select("id", "body", "cuts", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text, cuts = batch.column(3)[i].as_py().encode(), pa.array(batch.column(2)[i].values)
                start, count = cuts.field("start").to_numpy(), cuts.field("count").to_numpy()
                own = pa.array(np.full(len(cuts), i))
                pieces = [text[a:a + n + length - 1] for a, n in zip(start.tolist(), count.tolist())]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(own), batch.column(1).take(own), cuts.field("start"), cuts.field("alone"),
                    cuts.field("crowded"), cuts.field("shard"), pa.array(pieces, pa.binary()),
                ], ["id", "body", "start", "alone", "crowded", "shard", "bytes"])

    contexts = scratch.save(once.mapInArrow(
        cut, f"id {kind}, body long, start int, alone boolean, crowded boolean, shard long, bytes binary"
    ).dropDuplicates(["id", "body", "start"]), "contexts")
    in_shards = contexts.filter("not crowded").groupBy("shard").applyInArrow(
        lambda key, table: _repeated_in_shard(key, table, length), f"id {kind}, body long, start int, count int"
    )
    one_by_one = contexts.filter("crowded").select("id", "body", "alone", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.octet_length("bytes") - length + 1), lambda i: F.xxhash64(F.substring("bytes", i, F.lit(length)))
    )).alias("at", "string"), "start")
    seen = one_by_one.groupBy("string").count().filter("count > 1").select("string")
    single = one_by_one.filter("alone").join(seen, "string").select(
        "id", "body", (F.col("start") + F.col("at")).cast("int").alias("start"), F.lit(1).alias("count"))
    return whole.unionByName(in_shards).unionByName(single)


def cut_repeated_strings(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text",
                         length: int = 200) -> DataFrame:
    """``docs`` with ``kept`` (binary) in place of the text: its UTF-8 bytes
    without each byte that is part of a string of ``length`` bytes which also
    starts anywhere else, in the same text or another.  Plus ``n_bytes``
    (before), ``n_removed`` and ``n_spans`` (removed stretches).

    Nothing is kept of a string that occurs twice.  Strings never reach over
    a text's end, so texts shorter than ``length`` stay whole.  Null texts are
    empty.  Repeated rows are texts of their own and remove each other.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    others = [c for c in docs.columns if c not in (text_col, *added)]
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("body"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = scratch.save(repeated_starts(keyed, scratch, length).groupBy(
        F.col("id").alias("_id"), F.col("body").alias("_body")
    ).agg(F.collect_list(F.struct("start", "count")).alias("_ranges")), "ranges")
    source = docs.join(found, docs[id_col].eqNullSafe(found["_id"]) & (F.xxhash64(docs[text_col]) == found["_body"]), "left").select(
        *[docs[c].alias(f"c{i}") for i, c in enumerate(others)], found["_ranges"].alias("ranges"), docs[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges, rows = batch.columns[-2], []
            for block in textops.blocks(batch.columns[-1]):
                for i in range(block.rows):
                    text = block.data[block.bounds[i]:block.bounds[i + 1]]
                    own, gone, spans = ranges[block.first + i].values, np.zeros(len(text), bool), 0
                    if own is not None:
                        start, count = own.field("start").to_numpy(), own.field("count").to_numpy()
                        depth = np.bincount(start, minlength=len(text) + 1) - np.bincount(
                            start + count + length - 1, minlength=len(text) + 1)
                        gone = np.cumsum(depth)[:-1] > 0
                        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    rows.append((len(text), int(gone.sum()), spans, text[~gone].tobytes()))
            if rows:
                *numbers, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-2], *[pa.array(x, pa.int64()) for x in numbers], pa.array(kept, pa.binary())], [*others, *added])

    schema = docs.select(others).schema
    for name, type_name in zip(added, ("long", "long", "long", "binary")):
        schema = schema.add(name, type_name)
    return source.mapInArrow(run, schema)
