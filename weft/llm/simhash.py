"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has bit ``b`` set if ``b`` is set in over half of
its shingle hashes.  Fingerprints at most ``max_bits`` apart are found by
splitting them into blocks: of ``max_bits + 2`` blocks, two near fingerprints
share at least two, so they meet in a join on pairs of blocks and their
distance is then counted exactly.  Copies are one fingerprint throughout.

A block value that very many different fingerprints share (a template with
small edits) is not joined with itself, as that would cost the square of its
size.  Its fingerprints are linked through the points between them instead:
two fingerprints are at most two bits apart exactly if one bit flipped in
each can make them equal.  That is linear in their number and loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from weft.llm import textops
from weft.operators.components import connected_components
from weft.operators.graph import Graph
from weft.storage import Scratch

#: Fingerprints of one block pair that are still compared with each other.
COMPARED = 64


def _block_fingerprints(block: textops.Block, words: int, seed: int) -> np.ndarray:
    starts, ends, first = textops.word_spans(block)
    lower = textops.TO_LOWER[block.data]
    # The words of the block with one space after each.
    lengths = ends - starts
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    joined = np.full(begins[-1], 0x20, np.uint8)
    inside = np.ones(begins[-1], bool)
    inside[begins[1:] - 1] = False
    joined[inside] = lower[~textops.IS_SPACE[block.data]]
    count = np.diff(first)
    shingles = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], shingles)
    last = np.minimum(at + words, np.repeat(first[1:], shingles))
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(text[a:b], seed) for a, b in zip(begins[at].tolist(), (begins[last] - 1).tolist())),
        np.uint64, len(at),
    )
    out = np.zeros(block.rows, np.uint64)
    full = np.flatnonzero(shingles)
    if len(full):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        set_bits = np.add.reduceat(bits, bounds[:-1][full], axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * set_bits > shingles[full, None], axis=1).view(">u8").ravel()
    return out


def fingerprints(docs: DataFrame, text_col: str = "text", words: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` with ``fingerprint`` (long) in place of the text.

    Shingles are ``words`` consecutive words (runs without ASCII white space,
    A-Z in lower case) joined by a space and hashed with XXH64; a shorter text
    is one shingle.  Null, empty and blank texts have fingerprint 0.
    """
    others = [c for c in docs.columns if c not in (text_col, "fingerprint")]
    source = docs.select(*others, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_block_fingerprints(b, words, seed) for b in textops.blocks(batch.columns[-1], 1 << 19)]
            if found:
                values = pa.array(np.concatenate(found).view(np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], values], [*others, "fingerprint"])

    return source.mapInArrow(run, StructType([*source.schema.fields[:-1], StructField("fingerprint", LongType())]))


def _block_keys(value: Column, max_bits: int) -> Column:
    """One key for each pair of blocks: the pair's number and its bits."""
    cuts = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(masks, 2))]
    return F.array(*[
        F.struct(F.lit(i).alias("pair"), value.bitwiseAND(F.lit(m).cast("long")).alias("bits"))
        for i, m in enumerate(signed)
    ])


def near_links(prints: DataFrame, scratch: Scratch, max_bits: int = 2) -> DataFrame:
    """``(src, dst)`` links between different values of ``fingerprint`` that
    are at most ``max_bits`` (1 or 2) apart.  Within very common block pairs
    only enough links to keep everything connected that should be."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    distinct = scratch.save(prints.select("fingerprint").distinct(), "fingerprints")
    keyed = scratch.save(
        distinct.select("fingerprint", F.explode(_block_keys(F.col("fingerprint"), max_bits)).alias("key"))
        .select("fingerprint", "key.*"),
        "blocks",
    )
    sizes = keyed.groupBy("pair", "bits").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    few = sizes.filter(F.col("n") <= COMPARED).select("pair", "bits")
    small = keyed.join(few, ["pair", "bits"])
    met = small.join(small.withColumnRenamed("fingerprint", "other"), ["pair", "bits"]).filter(
        (F.col("fingerprint") < F.col("other"))
        & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits)
    ).select(F.col("fingerprint").alias("src"), F.col("other").alias("dst"))
    common = keyed.join(sizes.filter(F.col("n") > COMPARED).select("pair", "bits"), ["pair", "bits"], "left_semi")
    flips = [0] + [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    points = common.select("fingerprint").distinct().select(
        "fingerprint",
        F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(f).cast("long")) for f in flips])).alias("point"),
    )
    if max_bits == 1:
        # Only a fingerprint itself may be the meeting point.
        points = points.join(distinct.select(F.col("fingerprint").alias("point")), "point", "left_semi")
        hubs = points.select(F.col("point").alias("src"), F.col("fingerprint").alias("dst"))
    else:
        hubs = points.groupBy("point").agg(F.min("fingerprint").alias("src"), F.collect_set("fingerprint").alias("all"))
        hubs = hubs.select("src", F.explode("all").alias("dst"))  # at most 65 fingerprints touch a point
    return met.unionByName(hubs.filter("src != dst")).distinct()


def near_duplicate_groups(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(id, body, fingerprint, group, component)`` for each row of ``docs``.

    Documents linked directly or through others share a ``group`` (its least
    fingerprint) and a ``component`` (its smallest id; null ids only count if
    there is no other).  ``body`` is a hash of the text, which tells rows with
    equal ids apart.
    """
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("body"), F.col(text_col).alias("text"))
    prints = scratch.save(fingerprints(source, "text", words), "prints")
    links = scratch.save(near_links(prints, scratch, max_bits), "links")
    linked = Graph(links.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), links)
    joined = connected_components(linked, scratch).select(F.col("id").alias("fingerprint"), F.col("component").alias("group"))
    values = prints.groupBy("fingerprint").agg(F.min("id").alias("least")).join(joined, "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("group", "fingerprint").alias("group")
    )
    names = values.groupBy("group").agg(F.min("least").alias("component"))
    named = values.select("fingerprint", "group").join(names, "group")
    return prints.join(named, "fingerprint").select("id", "body", "fingerprint", "group", "component")


def keep_one_of_each_group(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text",
                           words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the one
    with the smallest id stays, once."""
    groups = near_duplicate_groups(docs, scratch, id_col, text_col, words, max_bits)
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "body")).alias("first")).select("first.id", "first.body")
    # Rows travel as one column, whatever the names of theirs.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("row_body"))
    kept = rows.join(first, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_body") == F.col("body")), "left_semi")
    return kept.dropDuplicates(["row_id", "row_body"]).select("row.*")
