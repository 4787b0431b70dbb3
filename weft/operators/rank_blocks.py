"""Rounds of delta propagation on blocks of vertices.

Vertices are dealt out to blocks by their id and numbered within them.  A
block keeps all links of its vertices in a few arrays, saved once in buckets by
block.  In each round a block adds up what it was told, and tells every other
block in one row what its vertices receive.  So rounds move arrays with one
value for each receiver, not rows that are hashed and summed one by one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.operators.graph import endpoint_ids
from weft.operators.links import shuffle_partitions
from weft.storage import Scratch

#: Links in one block, about.
BLOCK_LINKS = 1 << 20
_BLOCK = "block int, out binary, sender binary, first binary, receiver binary, target binary, until binary"
#: ``value`` is for the vertices ``at``, kept as gaps between them in as few bytes as they
#: need; without them it is what all vertices of the block gained so far.
_TOLD = "block int, at binary, value binary"


def _packed(links: pa.Table) -> pa.Table:
    """One row for a block: out-degrees by vertex; senders of links in order of their
    receivers; where each receiver's links begin; and where each target block's receivers end."""
    block, sender, out, target, receiver = (links[c].to_numpy() for c in ("block", "sender", "out", "target", "receiver"))
    degrees = np.ones(sender.max() + 1, np.int32)
    degrees[sender] = out
    order = np.lexsort((receiver, target))
    sender, target, receiver = sender[order], target[order], receiver[order]
    first = np.flatnonzero(np.append(True, (np.diff(target) != 0) | (np.diff(receiver) != 0)))
    targets, starts = np.unique(target[first], return_index=True)
    until = np.append(starts[1:], len(first))
    arrays = [degrees, sender, first, receiver[first], targets, until]
    return pa.table([pa.array(block[:1], pa.int32()), *[pa.array([a.astype(np.int32).tobytes()], pa.binary()) for a in arrays]],
                    names=["block", "out", "sender", "first", "receiver", "target", "until"])


def _told(block: int, gained: np.ndarray, links: pa.Table, delta: np.ndarray) -> pa.Table:
    """What a block tells others if its vertices send ``delta``, and what they gained."""
    blocks, at, value = [block], [None], [gained.tobytes()]
    if links.num_rows and delta.any():
        out, sender, first, receiver, target, until = (np.frombuffer(links[c][0].as_py(), np.int32) for c in links.column_names[1:])
        sums = np.add.reduceat((delta[:len(out)] / out)[sender], first)
        start = 0
        for other, end in zip(target.tolist(), until.tolist()):
            some = np.flatnonzero(sums[start:end])
            if len(some):
                blocks.append(other)
                gaps = np.diff(receiver[start:end][some], prepend=-1)
                at.append(gaps.astype(np.min_scalar_type(gaps.max())).tobytes())
                value.append(sums[start:end][some].tobytes())
            start = end
    return pa.table([pa.array(blocks, pa.int32()), pa.array(at, pa.binary()), pa.array(value, pa.binary())], names=["block", "at", "value"])


def _first_round(reset: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def tell(links: pa.Table, sizes: pa.Table) -> pa.Table:
        size = sizes["size"][0].as_py()
        return _told(sizes["block"][0].as_py(), np.zeros(size), links, np.full(size, reset))
    return tell


def _next_round(reset: float, tol: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def tell(links: pa.Table, told: pa.Table) -> pa.Table:
        at, value = told["at"].to_pylist(), told["value"].to_pylist()
        own = at.index(None)
        gained = np.frombuffer(value.pop(own))
        at.pop(own)
        gaps = [np.frombuffer(a, f"u{8 * len(a) // len(v)}") for a, v in zip(at, value)]
        places = np.concatenate([np.empty(0, np.int64), *[np.cumsum(g, dtype=np.int64) - 1 for g in gaps]])
        delta = (1.0 - reset) * np.bincount(places, np.frombuffer(b"".join(value)), len(gained))
        return _told(told["block"][0].as_py(), gained + delta, links, np.where(delta > tol, delta, 0.0))
    return tell


def _by_id(places: pa.Table, told: pa.Table) -> pa.Table:
    gained = np.frombuffer(told["value"][0].as_py())
    return pa.table({"id": places["id"], "delta": gained[places["place"].to_numpy()]})


def gains(edges: DataFrame, senders: DataFrame, scratch: Scratch, reset: float, tol: float,
          max_rounds: int | None, rounds_per_job: int, block_links: int = BLOCK_LINKS) -> tuple[DataFrame, int]:
    """``(id, delta)``, all that each end of ``src, dst`` received until nothing was sent, and
    the number of rounds.  ``senders`` has the links ``out`` of each ``src``, which must
    be few enough for one block."""
    partitions = shuffle_partitions(scratch.spark)
    count = max(partitions, (senders.agg(F.sum("out")).first()[0] or 0) // block_links + 1)
    dealt = endpoint_ids(edges).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    number = F.row_number().over(Window.partitionBy("block").orderBy("id")) - 1
    places = scratch.save(dealt.withColumn("place", number), "places")
    # Saved, so that both sides of the joins are shuffled and a hot vertex can be split.
    placed = scratch.save(senders.join(places.withColumnRenamed("id", "src"), "src").select("src", "out", "block", F.col("place").alias("sender")), "placed")
    receivers = places.select(F.col("id").alias("dst"), F.col("block").alias("target"), F.col("place").alias("receiver"))
    links = edges.select("src", "dst").join(placed, "src").join(receivers, "dst").select("block", "sender", F.col("out").cast("int"), "target", "receiver")
    packed = links.groupBy("block").applyInArrow(_packed, _BLOCK)
    blocks = scratch.save_bucketed(packed.repartition(partitions, "block"), "blocks", ["block"], partitions).groupBy("block")
    sizes = places.groupBy("block").agg(F.count(F.lit(1)).alias("size"))
    told, rounds, name = blocks.cogroup(sizes.groupBy("block")).applyInArrow(_first_round(reset), _TOLD), 1, None
    while True:
        for _ in range(rounds_per_job):
            told = blocks.cogroup(told.groupBy("block")).applyInArrow(_next_round(reset, tol), _TOLD)
        rounds += rounds_per_job
        told, last, name = scratch.save(told, f"told-{rounds}"), name, f"told-{rounds}"
        if last:
            scratch.drop(last)
        if told.filter("at is not null").isEmpty():
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    gained = scratch.save(places.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(_by_id, "id bigint, delta double"), "gained")
    for made in ("places", "placed", "blocks", name):
        scratch.drop(made)
    return gained, rounds
