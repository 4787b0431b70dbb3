"""From raw documents to packed training sequences.

Five stages, each written to shared storage before the next reads it: junk
goes, lines that many documents share stay in one, near duplicates are
reduced to one document, documents that hold benchmark items go, and the rest
is packed into sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.llm.decontaminate import drop_contaminated
from weft.llm.jobs import GOOD_FROM, byte_bpe_file, quality_model
from weft.llm.line_dedup import drop_common_lines
from weft.llm.packing import pack_documents
from weft.llm.quality import keep_good
from weft.llm.simhash import keep_one_of_each_group
from weft.storage import Scratch
from weft.tables import load


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, quality_model(spark, docs, sf_dir), GOOD_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the lines that stand in three or more and are
    kept in another one."""
    return drop_common_lines(docs, Scratch(spark, "pipeline-lines")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs, Scratch(spark, "pipeline-simhash"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return pack_documents(docs, byte_bpe_file(), Scratch(spark, "pipeline-packing"))


STAGES = [
    ("quality classifier", drop_junk),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        saved = scratch.save(stage(spark, docs, sf_dir), f"stage-{number}")
        scratch.drop(f"stage-{number - 1}")
        docs = saved
    return docs
