"""Pack tokenized documents into fixed-length training sequences.

Documents longer than a window are first cut into full windows; the rest of
each document is packed by best-fit decreasing: longest piece first, each
into the open window that it fills most.  Pieces of one length are alike, so
the plan is made for lengths and their counts alone.  It has a few thousand
rows however many documents there are, and every piece then finds its place
by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.llm import textops
from weft.storage import Scratch

#: Parts in which the pieces of one length are ranked, so that a length which
#: a third of all documents have is not ranked in one task.
_PARTS = 128


class CapacityTree:
    """Segment tree over remaining capacities 0 to ``size``: which have open
    windows, and the least one of those at or above a length."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.any = [False] * (2 * self.leaves)

    def set(self, capacity: int, is_open: bool) -> None:
        node = capacity + self.leaves
        self.any[node] = is_open
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        node = length + self.leaves
        while not self.any[node]:
            while node % 2:  # a right child: nothing more under its parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length below ``size``.

    Rows ``(length, rank, pieces, per_window, window, offset)``: the
    ``pieces`` from ``rank`` on go ``per_window`` at a time to consecutive
    windows from ``window`` on, the first of each at ``offset``.
    """
    tree, groups, plan, windows = CapacityTree(size), {}, [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                per, first = size // length, windows
                room, many = size, -(-left // per)
                windows += many
            else:
                first, many = groups[room].pop()
                per = room // length
                if not groups[room]:
                    tree.set(room, False)
            full = min(many, left // per)
            rest = left - full * per if full < many else 0
            used = full + (rest > 0)
            for begin, number, each in ((first, full, per), (first + full, int(rest > 0), rest)):
                if number:
                    plan.append((length, rank, number * each, each, begin, size - room))
                    rank += number * each
                    left -= number * each
                    if room - each * length:
                        groups.setdefault(room - each * length, []).append((begin, number))
                        tree.set(room - each * length, True)
            if many > used:
                groups.setdefault(room, []).append((first + used, many - used))
                tree.set(room, True)
    return plan


_SPACE_LIKE = textops.IS_SPACE | ((np.arange(256) >= 0x1C) & (np.arange(256) <= 0x1F))
#: First bytes of the UTF-8 characters that white space beyond ASCII is among.
_WIDE_2, _WIDE_3 = 0xC2, (0xE1, 0xE2, 0xE3)


class WordEncoder:
    """Token ids of whole texts by a byte-level BPE vocabulary.

    Such a tokenizer never joins bytes across a single space or line end, so
    texts are cut there, a space staying with the word after it, and each
    word is encoded once.  The vocabulary's special tokens hold neither, so
    they stay whole and get the ids that they have in the whole text.  The ids of recent words are kept in a table with
    one word for each value of some hash bits; others are encoded again.
    """

    SLOTS, WIDTH = 1 << 21, 10

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.line_end = self._encode(["\n"])[0][0]
        self.hashes = np.zeros(self.SLOTS, np.uint64)
        self.sizes = np.zeros(self.SLOTS, np.uint8)
        self.ids = np.zeros((self.SLOTS, self.WIDTH), np.min_scalar_type(self.tokenizer.get_vocab_size()))

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    @staticmethod
    def _cut(block: textops.Block) -> np.ndarray:
        """Where words start: at each text and around single separators."""
        data = np.concatenate([np.full(3, 0x20, np.uint8), block.data, np.full(2, 0x20, np.uint8)])
        place = np.flatnonzero((block.data == 0x20) | (block.data == 0x0A))
        before, after = data[place + 2], data[place + 4]
        single = ~(_SPACE_LIKE[before] | _SPACE_LIKE[after] | (data[place + 1] == _WIDE_2) | np.isin(data[place], _WIDE_3)
                   | (after == _WIDE_2) | np.isin(after, _WIDE_3))
        place = place[single]
        cuts = np.zeros(len(block.data) + 1, bool)
        cuts[place] = True
        cuts[place[block.data[place] == 0x0A] + 1] = True
        cuts[block.bounds] = True
        return np.flatnonzero(cuts)

    def _encode_words(self, block: textops.Block, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and how many each has.  Words are lines
        of one text, which is much faster than one by one, but for those with
        white space of their own."""
        raw, data = block.data.tobytes(), block.data
        words = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
        spaces = np.concatenate([[0], np.cumsum(_SPACE_LIKE[data])])
        head = starts + (data[starts] == 0x20)
        first = data[np.minimum(head, len(data) - 1)]
        odd = ((spaces[ends] > spaces[head]) | (head == ends) | (first == _WIDE_2) | np.isin(first, _WIDE_3)
               | (data[np.maximum(ends - 2, 0)] == _WIDE_2) | np.isin(data[np.maximum(ends - 3, 0)], _WIDE_3))
        ids, sizes = [None] * len(words), np.zeros(len(words), np.int64)
        plain = np.flatnonzero(~odd)
        if len(plain):
            together = self._encode(["\n".join(words[i] for i in plain.tolist()) + "\n"])[0]
            line_ends = np.flatnonzero(together == self.line_end)
            sizes[plain] = np.diff(np.concatenate([[-1], line_ends])) - 1
            together = together[together != self.line_end]
        else:
            together = np.zeros(0, np.uint32)
        alone = np.flatnonzero(odd)
        found = self._encode([words[i] for i in alone.tolist()])
        sizes[alone] = [len(x) for x in found]
        order = np.argsort(np.concatenate([plain, alone]), kind="stable")
        flat = np.concatenate([together, *found])
        given = np.concatenate([sizes[plain], sizes[alone]])
        begins = (np.cumsum(given) - given)[order]
        return flat[_ranges(begins, sizes)], sizes

    def encode(self, block: textops.Block) -> list[np.ndarray]:
        """The ids of each text."""
        if not len(block.data):
            return [np.zeros(0, np.uint32)] * block.rows
        cuts = self._cut(block)
        starts, ends = cuts[:-1], cuts[1:]
        hashes = textops.SubstringHashes(block.data).of(starts, ends) | np.uint64(1)
        slots = (hashes >> np.uint64(64 - self.SLOTS.bit_length() + 1)).astype(np.int64)
        missing = np.flatnonzero(self.hashes[slots] != hashes)
        _, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
        new = missing[first]
        flat, sizes = self._encode_words(block, starts[new], ends[new])
        begins = np.cumsum(sizes) - sizes
        # Known words first, from the table as it is; then it takes the new ones.
        counts = self.sizes[slots].astype(np.int64)
        counts[missing] = sizes[which]
        total = np.cumsum(counts)
        out = np.empty(total[-1], np.uint32)
        known = np.ones(len(starts), bool)
        known[missing] = False
        known = np.flatnonzero(known)
        for k in range(self.WIDTH):
            known = known[counts[known] > k]
            out[total[known] - counts[known] + k] = self.ids[slots[known], k]
        out[_ranges(total[missing] - counts[missing], counts[missing])] = flat[_ranges(begins[which], counts[missing])]
        short = np.flatnonzero(sizes <= self.WIDTH)
        slot, at = np.unique(slots[new[short]], return_index=True)
        short = short[at]
        self.hashes[slot], self.sizes[slot] = hashes[new[short]], sizes[short]
        for k in range(self.WIDTH):
            longer = sizes[short] > k
            self.ids[slot[longer], k] = flat[begins[short[longer]] + k]
        edges = np.concatenate([[0], total])[np.searchsorted(cuts, block.bounds)]
        return [out[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``begin, begin + 1, ...``, ``size`` of them for each begin in turn."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)


def encode_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                  size: int = 2048, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Every document's tokens cut into windows of ``size`` and a rest:
    ``(id, start, length, ids_crc32, doc_tokens[, ids])``.

    Each document ends with ``end_id``, which is all that a null or empty one
    has.  ``ids_crc32`` is taken over little-endian unsigned 32-bit ids.
    """
    source = docs.select(F.col(id_col), F.col(text_col))
    kind = source.schema[id_col].dataType.simpleString()
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    schema = f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            for block in textops.blocks(batch.column(1)):
                rows, pieces, ids = [], [], []
                for row, found in enumerate(encoder.encode(block), block.first):
                    tokens = np.append(found, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(tokens), size):
                        piece = tokens[start:start + size]
                        rows.append(row)
                        pieces.append((start, len(piece), zlib.crc32(piece.tobytes()), len(tokens)))
                        if with_ids:
                            ids.append(piece.astype(np.int32))
                columns = [batch.column(0).take(pa.array(rows)), *map(pa.array, np.array(pieces, np.int64).T)]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(ids)] * with_ids, names)

    return source.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, scratch: Scratch, id_col: str = "doc_id",
                   text_col: str = "text", size: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of :func:`encode_pieces` with their place: ``sequence_id``
    and ``offset`` in it.  Sequences hold ``size`` tokens at most and are
    filled without gaps from 0; what is missing at the end is padding."""
    pieces = scratch.save(encode_pieces(docs, tokenizer_file, id_col, text_col, size, end_id), "pieces")
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64(id_col, "start", "ids_crc32"), F.lit(_PARTS)))
    counts = pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_begin"))
    # One row for each length that occurs, so at most ``size`` rows.
    plan = best_fit_decreasing({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size)
    places = docs.sparkSession.createDataFrame(
        plan, "length long, _rank long, _pieces long, _per long, _window long, _offset long"
    )
    within = Window.partitionBy("length", "_part").orderBy(id_col, "start", "ids_crc32")
    ranked = pieces.withColumn("_row", F.row_number().over(within)).join(begins, ["length", "_part"])
    ranked = ranked.withColumn("_at", F.col("_begin") + F.col("_row") - 1)
    # The plan's size depends on ``size``, not on the number of documents.
    placed = ranked.join(F.broadcast(places), ["length"]).filter(
        (F.col("_at") >= F.col("_rank")) & (F.col("_at") < F.col("_rank") + F.col("_pieces"))
    )
    nth = F.col("_at") - F.col("_rank")
    return placed.select(
        id_col, "start", "length", "ids_crc32", "doc_tokens",
        (F.col("_window") + F.floor(nth / F.col("_per"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_per") * F.col("length")).alias("offset"),
    )
