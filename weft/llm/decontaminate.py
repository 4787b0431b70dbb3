"""Find benchmark items inside documents by MinHash containment search.

Items are partitioned by their number of word shingles into classes that
double in size.  For each class the documents are searched in overlapping
windows four times the class's least size, so an item that a window holds has
a Jaccard similarity of about a fifth with it at least, however long the
document is; one equal MinHash value out of 64 then finds it with near
certainty.  Each candidate is verified by the exact share of the item's
shingles that the whole document holds.  Items too short to have a shingle
are one themselves and are looked up as they are.

Signatures are only computed for windows with a shingle that is some item's
minimum: no other window can share a MinHash value.  Documents stay where
they are; the items travel to them in groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from weft.llm import textops

HASHES = 64
#: Text bytes of the items that travel to the documents at once.
GROUP_BYTES = 16 << 20
#: Shingles of the windows that get their signatures at once.
WINDOW_SHINGLES = 1 << 20


def _words(block: textops.Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each row's first."""
    lower = textops.Block(block.first, textops.TO_LOWER[block.data], block.bounds)
    starts, ends, first = textops.word_spans(lower)
    return textops.SubstringHashes(lower.data).of(starts, ends), first


_SEEDS = textops.mix(np.arange(1, HASHES + 1, dtype=np.uint64))


class ItemIndex:
    """MinHash values of a group of items by size class, with their shingles."""

    def __init__(self, texts: pa.Array, size: int, threshold: float):
        self.size, self.threshold = size, threshold
        self.items: list[np.ndarray] = []
        #: By number of words, the hashes of the items of fewer than ``size``, in order, and their numbers.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        whole: dict[int, list[tuple[int, int]]] = {}
        for block in textops.blocks(texts):
            words, first = _words(block)
            for row in np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size)).tolist():
                own = words[first[row]:first[row + 1]]
                only, _ = textops.shingle_hashes(own, np.array([0, len(own)]), len(own))
                whole.setdefault(len(own), []).append((int(only[0]), len(self.items) + row))
            hashes, bounds = textops.shingle_hashes(words, first, size)
            self.items += [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
        for count, found in whole.items():
            values, owners = zip(*sorted(found))
            self.short[count] = np.array(values, np.uint64), np.array(owners)
        lengths = np.array([len(x) for x in self.items])
        self.classes = []
        least = []
        for c in np.unique(np.log2(lengths[lengths > 0]).astype(int)).tolist() if lengths.any() else []:
            members = np.flatnonzero((lengths >= 1 << c) & (lengths < 2 << c))
            values, owners, minima = [], [], []
            for i in members.tolist():
                mixed = textops.mix(self.items[i][:, None] ^ _SEEDS)
                at = mixed.argmin(axis=0)
                minima.append(self.items[i][at])
                values.append(mixed[at, np.arange(HASHES)])
                owners.append(np.full(HASHES, i))
            values, owners = np.concatenate(values), np.concatenate(owners)
            order = np.argsort(values, kind="stable")
            minima = np.unique(np.concatenate(minima))
            self.classes.append((4 << c, minima, values[order], owners[order]))
            least.append(minima)
        self.marked = np.zeros(1 << 22, bool)
        if least:
            self.marked[np.concatenate(least) & np.uint64((1 << 22) - 1)] = True

    def search(self, block: textops.Block) -> Iterator[tuple[int, int, float]]:
        """``(row, item, containment)`` for every item found in the block."""
        words, first = _words(block)
        for count, (values, owners) in self.short.items():
            hashes, bounds = textops.shingle_hashes(words, first, count)
            low, high = np.searchsorted(values, hashes, "left"), np.searchsorted(values, hashes, "right")
            at = np.flatnonzero(high > low)
            rows = np.searchsorted(bounds, at, "right") - 1
            for row, item in sorted({(r, int(i)) for r, k in zip(rows.tolist(), at.tolist()) for i in owners[low[k]:high[k]]}):
                yield block.first + row, item, 1.0
        hashes, bounds = textops.shingle_hashes(words, first, self.size)
        near = np.flatnonzero(self.marked[hashes & np.uint64((1 << 22) - 1)])
        if not len(near):
            return
        pairs = set()
        for width, minima, values, owners in self.classes:
            place = np.minimum(np.searchsorted(minima, hashes[near]), len(minima) - 1)
            hits = near[minima[place] == hashes[near]]
            rows = np.searchsorted(bounds, hits, "right") - 1
            step = (hits - bounds[rows]) // (width // 2)
            # Two windows hold each place, the one that starts before and its predecessor.
            windows = np.unique(np.concatenate([
                np.stack([rows, step], 1), np.stack([rows, np.maximum(step - 1, 0)], 1)
            ]), axis=0)
            many = max(1, WINDOW_SHINGLES // width)
            for part in range(0, len(windows), many):
                row, number = windows[part:part + many].T
                start = bounds[row] + number * (width // 2)
                cells = np.minimum(start[:, None] + np.arange(width), bounds[row + 1][:, None] - 1)
                inside = hashes[cells]
                for seed in _SEEDS:
                    value = textops.mix(inside ^ seed).min(axis=1)
                    low, high = np.searchsorted(values, value, "left"), np.searchsorted(values, value, "right")
                    for k in np.flatnonzero(high > low).tolist():
                        pairs.update((int(row[k]), int(i)) for i in owners[low[k]:high[k]])
        known: tuple[int, np.ndarray] = (-1, hashes[:0])
        for row, item in sorted(pairs):
            if known[0] != row:
                known = row, np.unique(hashes[bounds[row]:bounds[row + 1]])
            own = self.items[item]
            place = np.minimum(np.searchsorted(known[1], own), len(known[1]) - 1)
            share = float((known[1][place] == own).mean())
            if share >= self.threshold:
                yield block.first + row, item, share


def _item_groups(items: DataFrame, id_col: str, text_col: str) -> Iterator[pa.Table]:
    """The items as Arrow tables of about ``GROUP_BYTES`` of text at most."""
    named = items.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).distinct()
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + total // GROUP_BYTES
    for k in range(groups):
        yield named.filter(F.pmod(F.xxhash64("id", "text"), F.lit(groups)) == k).toArrow()


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text", words: int = 5,
               threshold: float = 0.8) -> DataFrame:
    """``(doc id, item id, containment)`` for every item of which a document
    holds at least ``threshold`` of the distinct ``words``-word shingles.

    Words are runs without ASCII white space, A-Z in lower case.  An item of
    fewer than ``words`` words is found where all of them stand in a row;
    items without any word, and anything in documents without, never are.  Repeated rows of ``docs`` are
    each reported.
    """
    source = docs.select(F.col(id_col), F.col(text_col))
    schema = StructType([
        StructField(id_col, source.schema[id_col].dataType), StructField(item_id, items.schema[item_id].dataType),
        StructField("containment", DoubleType()),
    ])
    found = None
    for group in _item_groups(items, item_id, item_text):
        index = docs.sparkSession.sparkContext.broadcast((group["id"].combine_chunks(), ItemIndex(group["text"], words, threshold)))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            ids, search = index.value
            for batch in batches:
                hits = [hit for block in textops.blocks(batch.column(1)) for hit in search.search(block)]
                if hits:
                    rows, which, share = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), ids.take(pa.array(which)), pa.array(share, pa.float64())],
                        schema.names,
                    )

        part = source.mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                      item_text: str = "text", words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_items` finds no item, with
    all their columns."""
    at = docs.columns.index(text_col)
    for group in _item_groups(items, item_id, item_text):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(group["text"], words, threshold))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for block in textops.blocks(batch.column(at)):
                    clean[[row for row, _, _ in index.value.search(block)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
