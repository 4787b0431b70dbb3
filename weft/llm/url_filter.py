"""Allow or block URLs by rules, and by character statistics where none fits.

URLs that the rules decide train two character models, one of allowed and one
of blocked URLs.  Each predicts a character from up to five before it,
blending the statistics of longer and shorter contexts (Witten-Bell
smoothing).  An undecided URL gets the difference of the two models' mean log
likelihood per character, and is allowed above a threshold that is calibrated
on decided URLs which the models used for them have not seen.

All counts cover every URL and stay distributed; only the threshold's four
moments reach the driver.  Repeated URLs count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.storage import Scratch

CONTEXT = 5
_START, _END = "\u0002", "\u0003"
#: Models by the fold of URLs that they leave out; the first leaves out none.
_MODELS = (None, 0, 1)


@dataclass(frozen=True)
class UrlRule:
    """``place`` is a host and a path prefix, such as ``example.net/en/``.
    The rule fits the host, all its subdomains, and paths with that prefix."""

    place: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.place.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _first_fit(rules: list[UrlRule], host: Column, path: Column, value: str) -> Column:
    longest_first = sorted(rules, key=lambda r: (-len(r.place), r.place))
    return F.coalesce(*[F.when(r.fits(host, path), F.lit(getattr(r, value))) for r in longest_first],
                      F.lit(None).cast("string"))


def _grams(urls: DataFrame) -> DataFrame:
    """Every character of each URL with the ``CONTEXT`` characters before it."""
    padded = F.concat(F.lit(_START * CONTEXT), F.col("url"), F.lit(_END))
    return urls.select("*", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("url") + 1), lambda i: F.substring(padded, i, F.lit(CONTEXT + 1))
    )).alias("gram"))


def _log_ratios(counts: DataFrame) -> DataFrame:
    """``(gram, ratio0, ratio1, ratio2)``: for each model the log of how much
    likelier the gram's last character is in allowed than in blocked URLs."""
    kinds = [f"{verdict}{m}" for m in range(len(_MODELS)) for verdict in ("allow", "block")]
    smoothed = None
    for size in range(1, CONTEXT + 2):
        level = counts.groupBy(F.substring("gram", -size, size).alias("gram")).agg(*[F.sum(k).alias(k) for k in kinds])
        # A context has at most as many rows as there are characters.
        context = Window.partitionBy(F.substring("gram", 1, size - 1))
        level = level.select(
            "gram", *kinds, F.count(F.lit(1)).over(context).alias("letters"),
            *[F.sum(k).over(context).alias(f"{k}_all") for k in kinds],
            *[F.sum((F.col(k) > 0).cast("int")).over(context).alias(f"{k}_kinds") for k in kinds],
        )
        if smoothed is None:
            shares = [((F.col(k) + 1) / (F.col(f"{k}_all") + F.col("letters"))).alias(f"{k}_p") for k in kinds]
        else:
            level = level.withColumn("shorter", F.substring("gram", 2, size)).join(smoothed, "shorter")
            shares = [
                F.when(F.col(f"{k}_all") == 0, F.col(f"{k}_p")).otherwise(
                    (F.col(k) + F.col(f"{k}_kinds") * F.col(f"{k}_p")) / (F.col(f"{k}_all") + F.col(f"{k}_kinds"))
                ).alias(f"{k}_p") for k in kinds
            ]
        smoothed = level.select(F.col("gram").alias("shorter"), *shares)
    return smoothed.select(F.col("shorter").alias("gram"), *[
        F.log(F.col(f"allow{m}_p") / F.col(f"block{m}_p")).alias(f"ratio{m}") for m in range(len(_MODELS))
    ])


def judge_urls(pages: DataFrame, rules: list[UrlRule], scratch: Scratch, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest fitting rule decides and is named in ``rule``.  Without one,
    ``rule`` is null and the models decide: allow for a ``score`` of 0 or more.
    Null URLs are judged like empty ones.  Columns of ``pages`` with those
    names are replaced.
    """
    others = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "score")]
    url = F.col("page")[url_col]
    # Rows travel as one column, whatever the names of theirs.
    taken = pages.select(F.struct(*others).alias("page")).select(
        "page", F.coalesce(url, F.lit("")).alias("url"), url_host(url).alias("host"), url_path(url).alias("path")
    ).withColumns({
        "rule": _first_fit(rules, F.col("host"), F.col("path"), "place"),
        "label": _first_fit(rules, F.col("host"), F.col("path"), "verdict"),
    })
    urls = taken.select("url", "label").distinct().withColumn(
        "fold", F.pmod(F.xxhash64("url"), F.lit(2)).cast("int")
    )
    grams = scratch.save(_grams(urls), "grams")
    counts = scratch.save(grams.groupBy("gram").agg(*[
        F.sum(((F.col("label") == v) & (F.lit(True) if out is None else F.col("fold") != out)).cast("long")).alias(f"{v}{m}")
        for m, out in enumerate(_MODELS) for v in ("allow", "block")
    ]).na.fill(0), "gram-counts")
    ratio = F.when(F.col("label").isNull(), F.col("ratio0")).when(F.col("fold") == 0, F.col("ratio1")).otherwise(F.col("ratio2"))
    scores = scratch.save(
        grams.join(_log_ratios(counts), "gram").groupBy("url", "label").agg(F.avg(ratio).alias("raw")), "scores"
    )
    moments = {r["label"]: (r["mean"], r["spread"]) for r in scores.filter("label is not null").groupBy("label").agg(
        F.avg("raw").alias("mean"), (F.stddev_pop("raw") + 1e-6).alias("spread")).collect()}
    threshold = 0.0
    if {"allow", "block"} <= moments.keys():
        (good, wide), (bad, narrow) = moments["allow"], moments["block"]
        threshold = (good * narrow + bad * wide) / (wide + narrow)
    joined = taken.join(scores.select("url", (F.col("raw") - threshold).alias("score")), "url", "left")
    by_score = F.when(F.col("score") >= 0, "allow").otherwise("block")
    return joined.select("page.*", "host", "path", "rule", F.coalesce("label", by_score).alias("verdict"), "score")
