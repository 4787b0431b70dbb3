"""How soon something passed on at each contact reaches everyone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.operators.links import Links
from weft.operators.pointers import follow_to_end
from weft.storage import Scratch

_ALWAYS = -(1 << 62)


def earliest_arrival(contacts: DataFrame, source: int, scratch: Scratch) -> DataFrame:
    """``id, reached, told_by, steps`` from contacts ``a, b, at`` (a whole
    number) between two parties.

    The source knows from the beginning.  Who knew before a contact tells the
    other party, who knows from then on.  ``told_by`` is who did so at the
    earliest time, the lowest id of several, and ``steps`` how often it was
    passed on from the source.  Ids never reached, and the source, are left out.

    In every round those who learned of it, or learned of it earlier, tell
    others; what they could tell later than known is dropped before it moves.
    """
    ends = F.inline(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other"), "at"), F.struct(F.col("b").alias("id"), F.col("a").alias("other"), "at")))
    met = Links(scratch.save(contacts.filter("a != b").select(ends).distinct(), "pairs"), ["id"], scratch, "contacts")
    scratch.drop("pairs")
    start = contacts.sparkSession.createDataFrame([(source, _ALWAYS)], "id bigint, reached bigint")
    known = scratch.save(start, "known-0")
    news, number = known, 0
    while not news.isEmpty():
        told = met.meet(news).filter(F.col("at") > F.col("reached")).groupBy(F.col("other").alias("id")).agg(F.min("at").alias("told"))
        number += 1
        both = scratch.save(known.join(told, "id", "full").select(
            "id", F.least("reached", "told").alias("reached"), (F.col("reached").isNull() | (F.col("told") < F.col("reached"))).alias("is_news")), f"known-{number}")
        scratch.drop(f"known-{number - 1}")
        known, news = both.select("id", "reached"), both.filter("is_news").select("id", "reached")
    tellers = known.select("id", F.col("reached").alias("knew"))
    first = met.meet(tellers).filter("at > knew").select(F.col("id").alias("teller"), F.col("other").alias("id"), "at").join(
        known, "id").filter("at = reached").groupBy("id").agg(F.min("teller").alias("told_by"), F.first("reached").alias("reached"))
    first = scratch.save(first, "first-told")
    chains = first.select("id", F.col("told_by").alias("next"), F.lit(0).alias("bits")).unionByName(
        start.select("id", F.lit(None).cast("bigint").alias("next"), F.lit(0).alias("bits")))
    return first.join(follow_to_end(chains, scratch, "chains").select("id", "steps"), "id").select("id", "reached", "told_by", "steps")
