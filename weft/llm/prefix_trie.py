"""Which beginnings conversations share: a trie of turns.

The trie is kept as a table of compacted nodes.  A node stands for a
beginning after which conversations differ or at which one ends, and its edge
lists the turns since the node above.  Following Belazzougui, Boldi, Pagh and
Vigna ("Monotone minimal perfect hashing: searching a sorted table with O(1)
accesses", 2009), a node is found by its handle: the beginning whose length,
among those on the edge, is divisible by the highest power of two.  So the
node where a conversation leaves the trie is found in as many joins as its
number of turns has binary digits, however deep the trie is.

Conversations are inserted in batches, each as large as all before it.  A
batch moves only the turns that the trie doesn't hold yet.  Equal
conversations are counted first and inserted once.

A beginning of any length has a key of 128 bits: the exclusive or of hashes of
its turns and their places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.storage import Scratch

_WORD = r"[^\x20\x09-\x0D]+"
#: Batches hold 1, 1, 2 and 4 eighths of all conversations.
_BATCHES = [(0, 1), (1, 2), (2, 4), (4, 8)]


def _key(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _nothing() -> Column:
    return _key(F.lit(0).cast("long"), F.lit(0).cast("long"))


def _same(one: Column, other: Column) -> Column:
    return (one["a"] == other["a"]) & (one["b"] == other["b"])


def _fattest(low: Column, high: Column) -> Column:
    """Of the numbers over ``low`` up to ``high``, the one that the highest power of two divides."""
    digits = F.length(F.bin(low.cast("long").bitwiseXOR(high.cast("long")))) - 1
    return high - high % F.call_function("shiftleft", F.lit(1), digits)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``(conv_id, body, path)``: the keys of all beginnings, each with the
    number of words up to there; ``body`` is the last one."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
                        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("a").isNull(), F.col("turn").asc_nulls_first(), "a", "b")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, 0)
    placed = said.withColumn("depth", F.row_number().over(by_turn)).select(
        "conv_id", "depth", F.col("a").isNotNull().alias("said"), F.sum("words").over(so_far).alias("upto"),
        _key(F.bit_xor(F.xxhash64("a", "b", "depth")).over(so_far), F.bit_xor(F.xxhash64("depth", "b", "a")).over(so_far)).alias("key"),
    )
    path = F.sort_array(F.collect_list(F.when(F.col("said"), F.struct("depth", "key", "upto"))))
    return placed.groupBy("conv_id").agg(F.transform(path, lambda p: F.struct(p["key"], p["upto"])).alias("path")).select(
        "conv_id", F.coalesce(F.get("path", F.size("path") - 1)["key"], _nothing()).alias("body"), "path")


def _cut(edges: DataFrame) -> DataFrame:
    """Nodes from rows of ``(parent, top, before, edge, cuts)``: edges that
    begin ``top`` turns deep, ``before`` words in, and the depths of nodes on
    them, in order."""
    pieces = edges.withColumn("piece", F.explode(F.transform("cuts", lambda c, i: F.struct(
        F.when(i == 0, F.col("top")).otherwise(F.get("cuts", i - 1)).alias("top"), c.alias("bottom")))))
    above = F.get("edge", F.col("piece.top") - F.col("top") - 1)
    nodes = pieces.select(
        F.when(F.col("piece.top") == F.col("top"), F.col("parent")).otherwise(above["key"]).alias("parent"),
        F.when(F.col("piece.top") == F.col("top"), F.col("before")).otherwise(above["upto"]).alias("before"),
        "piece.top", "piece.bottom", F.slice("edge", F.col("piece.top") - F.col("top") + 1, F.col("piece.bottom") - F.col("piece.top")).alias("edge"),
    )
    return nodes.select(
        F.get("edge", F.size("edge") - 1)["key"].alias("key"), F.get("edge", F.lit(0))["key"].alias("first"),
        F.get("edge", _fattest(F.col("top"), F.col("bottom")) - F.col("top") - 1)["key"].alias("handle"), "parent", "before", "top", "bottom", "edge",
    )


def _locate(bodies: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """``bodies`` with ``known``, the number of turns that the trie already
    holds, and the node on whose edge that is, if it is within one."""
    # ``low`` turns are known to lead to a node; one at up to ``high`` turns may follow.
    at = bodies.withColumn("low", F.lit(0)).withColumn("high", F.size("path"))
    handles = nodes.select(F.col("handle").alias("_handle"), F.col("key").alias("_key"), F.col("top").alias("_top"), F.col("bottom").alias("_bottom"))
    for _ in range(longest.bit_length()):
        asked = at.withColumn("_at", F.when(F.col("low") < F.col("high"), _fattest(F.col("low"), F.col("high")))).withColumn(
            "_asked", F.get("path", F.col("_at") - 1)["key"])
        met = asked.join(handles, _same(F.col("_asked"), F.col("_handle")), "left")
        whole = F.coalesce(_same(F.get("path", F.col("_bottom") - 1)["key"], F.col("_key")), F.lit(False))
        at = met.select(
            *bodies.columns,
            F.when(F.col("_top").isNull(), F.col("low")).when(whole, F.col("_bottom")).otherwise(F.col("_top")).alias("low"),
            F.when(F.col("_at").isNull(), F.col("high")).when(F.col("_top").isNull(), F.col("_at") - 1)
            .when(whole, F.greatest("high", "_bottom")).otherwise(F.col("_top")).alias("high"),
        )
    below = nodes.select(F.col("first").alias("_first"), F.col("key").alias("node"), F.col("bottom").alias("node_bottom"), F.col("edge").alias("_edge"))
    left = at.withColumn("_next", F.get("path", F.col("low"))["key"]).join(below, _same(F.col("_next"), F.col("_first")), "left")
    # Beginnings of different lengths never have equal keys, so common keys are common turns.
    common = F.size(F.array_intersect(F.transform("_edge", lambda e: e["key"]), F.transform("path", lambda p: p["key"])))
    return left.select(*bodies.columns, (F.col("low") + F.coalesce(F.when(F.col("node").isNotNull(), common), F.lit(0))).alias("known"), "node", "node_bottom")


def _insert(nodes: DataFrame | None, batch: DataFrame, scratch: Scratch, number: int, longest: int) -> DataFrame:
    if nodes is None:
        located = batch.withColumn("known", F.lit(0))
    else:
        located = scratch.save(_locate(batch, nodes, longest), f"located-{number}")
    new = located.filter(F.size("path") > F.col("known")).select(
        "body", F.col("known").alias("top"), F.coalesce(F.get("path", F.col("known") - 1), F.struct(_nothing().alias("key"), F.lit(0).cast("long").alias("upto"))).alias("from"),
        F.posexplode(F.slice("path", F.col("known") + 1, F.size("path") - F.col("known"))).alias("i", "step"),
        F.slice("path", F.col("known") + 2, F.size("path")).alias("later"),
    ).select("body", "top", "from", (F.col("top") + F.col("i") + 1).alias("depth"), "step", F.get("later", F.col("i"))["key"].alias("next"))
    new = scratch.save(new, f"new-turns-{number}")
    # A node where conversations end or go on differently.
    forks = new.groupBy(F.col("step.key").alias("fork")).agg(
        F.min("next.a").alias("a"), F.max("next.a").alias("c"), F.min("next.b").alias("b"), F.max("next.b").alias("d"),
        F.count_if(F.col("next").isNull()).alias("ends"),
    ).filter("ends > 0 or a != c or b != d").select("fork")
    forks = scratch.save(forks, f"forks-{number}")
    marked = new.join(forks, _same(F.col("step.key"), F.col("fork")), "left").groupBy("body").agg(
        F.first("from").alias("from"), F.first("top").alias("top"),
        F.sort_array(F.collect_list(F.struct("depth", "step", F.col("fork").isNotNull().alias("is_node")))).alias("steps"))
    added = _cut(marked.select(
        F.col("from.key").alias("parent"), "top", F.col("from.upto").alias("before"), F.col("steps.step").alias("edge"),
        F.transform(F.filter("steps", lambda s: s["is_node"]), lambda s: s["depth"]).alias("cuts"))).dropDuplicates(["key"])
    if nodes is not None:
        splits = located.filter("known < node_bottom").groupBy(F.col("node").alias("_node")).agg(F.collect_set("known").alias("splits"))
        splits = scratch.save(splits, f"splits-{number}")
        cuts = F.sort_array(F.array_append(F.coalesce("splits", F.array().cast("array<int>")), F.col("bottom")))
        added = added.unionByName(_cut(nodes.join(splits, _same(F.col("key"), F.col("_node")), "left").select("parent", "top", "before", "edge", cuts.alias("cuts"))))
    saved = scratch.save(added, f"nodes-{number}")
    for name in (f"located-{number}", f"new-turns-{number}", f"forks-{number}", f"splits-{number}", f"nodes-{number - 1}"):
        scratch.drop(name)
    return saved


def _subtree_sums(nodes: DataFrame, scratch: Scratch, sums: list[str]) -> DataFrame:
    """Add to each node the ``sums``, and the ``least`` id, of all below it.

    In each round a node passes on what it has gathered and then looks twice
    as far up, so rounds grow with the logarithm of the trie's height."""
    state, number = scratch.save(nodes.withColumn("up", F.col("parent")), "sums-0"), 0
    while not state.filter("up is not null").isEmpty():
        gathered = scratch.save(state.filter("up is not null").groupBy(F.col("up").alias("_to")).agg(
            *[F.sum(c).alias(f"_{c}") for c in sums], F.min("least").alias("_least")), f"gathered-{number}")
        hops = state.select(F.col("key").alias("_key"), F.col("up").alias("_up"))
        kept = [c for c in state.columns if c not in (*sums, "least", "up")]
        taken = state.join(gathered, _same(F.col("key"), F.col("_to")), "left").join(hops, _same(F.col("up"), F.col("_key")), "left")
        state = scratch.save(taken.select(
            *kept, *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sums], F.least("least", "_least").alias("least"), F.col("_up").alias("up"),
        ), f"sums-{number + 1}")
        scratch.drop(f"sums-{number}")
        scratch.drop(f"gathered-{number}")
        number += 1
    return state


@dataclass
class ConversationTrie:
    """``nodes`` has a row for each beginning that occurs, ``members`` the
    ``key`` of the one at which each ``conv_id`` ends."""

    nodes: DataFrame
    members: DataFrame


def build_trie(turns: DataFrame, scratch: Scratch, conversations: DataFrame | None = None) -> ConversationTrie:
    """The beginnings of conversations, from rows of ``(conv_id, turn, role,
    text)``, and what each would save if it were processed once.

    ``nodes`` has ``key``, ``depth`` (turns; 0 for the beginning without any),
    ``conv_id`` (the smallest that begins so), ``parent_conv_id`` (that of the
    beginning one turn shorter), ``n_convs``, ``n_children`` (ways to go on),
    ``n_leaves`` (beginnings under it, or itself, after which nothing follows)
    and ``saved_tokens``: over all beginnings under it and itself, the words of
    the last turn times the conversations after the first.

    ``conversations`` lists ids that count even if they have no turn.  Null
    roles and texts are empty; null turn numbers come first, and rows of one
    turn number follow each other in an order given by their contents.  Rows
    without an id are one conversation, whose id is never the smallest.
    Without conversations there are no nodes.  A task holds 32 bytes for each
    turn of a conversation, never its texts.
    """
    paths = scratch.save(_paths(turns, conversations), "paths")
    bodies = scratch.save(paths.groupBy("body").agg(
        F.count(F.lit(1)).alias("ends"), F.min("conv_id").alias("least"), F.first("path").alias("path")), "bodies")
    longest = bodies.agg(F.max(F.size("path"))).first()[0] or 0
    nodes, part = None, F.pmod(F.xxhash64("body"), F.lit(8))
    for number, (first, end) in enumerate(_BATCHES):
        nodes = _insert(nodes, bodies.filter((part >= first) & (part < end)).select("body", "path"), scratch, number, longest)
    step = F.struct(_nothing().alias("key"), F.lit(0).cast("long").alias("upto"))
    root = bodies.limit(1).select(_nothing().alias("key"), F.lit(0).cast("long").alias("before"), F.lit(-1).alias("top"), F.lit(0).alias("bottom"), F.array(step).alias("edge"))
    nodes = nodes.select("key", "parent", "before", "top", "bottom", "edge").unionByName(root, allowMissingColumns=True)
    children = scratch.save(nodes.filter("parent is not null").groupBy(F.col("parent").alias("_of")).agg(F.count(F.lit(1)).alias("children")), "children")
    ends = bodies.select(F.col("body").alias("_body"), "ends", "least")
    upto = F.get("edge", F.size("edge") - 1)["upto"]
    measured = nodes.join(children, _same(F.col("key"), F.col("_of")), "left").join(ends, _same(F.col("key"), F.col("_body")), "left").select(
        "key", "parent", "before", "top", "bottom", "edge", F.coalesce("children", F.lit(0)).alias("children"), "least",
        F.coalesce("ends", F.lit(0)).alias("convs"), F.col("children").isNull().cast("long").alias("leaves"),
        (F.coalesce("ends", F.lit(0)) * upto).alias("read"), (upto - F.col("before")).alias("distinct"),
    )
    summed = _subtree_sums(measured, scratch, ["convs", "leaves", "read", "distinct"])
    above = summed.select(F.col("key").alias("_above"), F.col("least").alias("_least"))
    expanded = summed.join(above, _same(F.col("parent"), F.col("_above")), "left").select("*", F.posexplode("edge").alias("i", "step"))
    earlier = F.when(F.col("i") == 0, F.col("before")).otherwise(F.get("edge", F.col("i") - 1)["upto"])
    depth = F.col("top") + F.col("i") + 1
    return ConversationTrie(expanded.select(
        F.col("step.key").alias("key"), F.col("least").alias("conv_id"), depth.cast("long").alias("depth"),
        F.when(F.col("i") == 0, F.col("_least")).otherwise(F.col("least")).alias("parent_conv_id"), F.col("convs").alias("n_convs"),
        F.when(depth < F.col("bottom"), F.lit(1)).otherwise(F.col("children")).cast("long").alias("n_children"), F.col("leaves").alias("n_leaves"),
        # Words read from here on by all, less those read once.
        (F.col("read") - F.col("convs") * earlier - F.col("distinct") + earlier - F.col("before")).alias("saved_tokens"),
    ), paths.select("conv_id", F.col("body").alias("key")))


def member_digests(members: DataFrame) -> DataFrame:
    """``(key, ends_sha256)``: SHA-256 of the ids that end at each key, in
    numeric order and joined by commas.

    Ids are put together in stretches of 65,536 numbers; one task then hashes
    a key's stretches one after another, holding one at a time."""
    stretch = members.groupBy("key", F.shiftright("conv_id", 16).alias("stretch")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, done = None, None, []
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != now:
                    if now is not None:
                        done.append({"key": now, "ends_sha256": digest.hexdigest()})
                    now, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            if done:
                yield pa.RecordBatch.from_pylist(done)
                done = []
        if now is not None:
            yield pa.RecordBatch.from_pylist([{"key": now, "ends_sha256": digest.hexdigest()}])

    return stretch.repartition("key").sortWithinPartitions("key", "stretch").select("key", "ids").mapInArrow(
        run, "key struct<a: long, b: long>, ends_sha256 string")
