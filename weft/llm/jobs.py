"""The training-data operators applied to the tables of a data folder.

Each function takes the session and the folder and returns the operator's
whole result in a compact form: digests of texts instead of the texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.chat import format_windows, read_back
from weft.llm.decontaminate import find_items
from weft.llm.line_dedup import drop_common_lines
from weft.llm.neighbours import nearest
from weft.llm.packing import pack_documents
from weft.llm.prefix_trie import build_trie, member_digests
from weft.llm.quality import QualityModel, fit_quality, score_quality
from weft.llm.sampling import in_fold
from weft.llm.simhash import near_duplicate_groups
from weft.llm.substring_dedup import cut_repeated_strings
from weft.llm.toxicity import fit_toxicity, score_toxicity
from weft.llm.url_filter import UrlRule, judge_urls
from weft.llm.vector_codes import compress_vectors
from weft.llm.warc import build_index, find_captures, read_records, write_archives
from weft.storage import Scratch
from weft.tables import load

#: Documents that score less are junk.
GOOD_FROM = 0.3
TOXIC_FROM = 0.7


def byte_bpe_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of ``documents`` goes in sequences of 2048 tokens."""
    return pack_documents(load(spark, data_dir, "documents"), byte_bpe_file(), Scratch(spark, "packing"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    labels = load(spark, data_dir, "labels").filter(~in_fold("doc_id", 3, 1))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and how much of it."""
    return find_items(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that three or more documents share stay in one of them."""
    kept = drop_common_lines(load(spark, data_dir, "documents"), Scratch(spark, "lines"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    groups = near_duplicate_groups(load(spark, data_dir, "documents"), Scratch(spark, "simhash"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel | None:
    """Learned from the documents labelled good in four fifths of the labels."""
    good = load(spark, data_dir, "labels").filter((F.col("quality") == 1) & ~in_fold("doc_id", 5, 0))
    return fit_quality(docs, good)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_model(spark, docs, data_dir))
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


URL_RULES = [
    UrlRule("net/", "block"), UrlRule("example.net/en/", "allow"), UrlRule("example.com/de/", "block"), UrlRule("org/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each of ``pages``."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES, Scratch(spark, "urls")).select("page_id", "host", "path", "rule", "verdict", "score")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted windows say when read back."""
    scratch = Scratch(turns.sparkSession, "chat")
    windows = scratch.save(format_windows(turns, scratch), "formatted")
    read = read_back(windows).select(
        "conv_id", "window", F.size("turns").alias("n"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
        F.array_join("learned", "").alias("learned"),
    )
    sizes = windows.groupBy("conv_id").agg(F.sum(F.length("text")).alias("formatted_chars"))
    # A digest needs a conversation's text in one place, so here it is gathered.
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sort_array(F.collect_list(F.struct("window", "said", "learned"))).alias("all"),
    ).select("conv_id", "n_turns", F.array_join("all.said", "").alias("said"), F.array_join("all.learned", "").alias("learned"))
    return whole.join(sizes.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "n_turns", F.sha2(F.col("said").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` to every twentieth one."""
    found = nearest(load(spark, data_dir, "embeddings"), F.col("id") % 20 == 0, Scratch(spark, "neighbours"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of ``documents`` without strings of 200 bytes that occur twice."""
    kept = cut_repeated_strings(load(spark, data_dir, "documents").select("doc_id", "text"), Scratch(spark, "strings"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte codes of ``embeddings``, with each vector's error and that
    of all vectors with its label."""
    scratch = Scratch(spark, "codes")
    coded, books = compress_vectors(load(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"), scratch)
    coded = scratch.save(coded, "coded")
    # Saved, so that a join too large to broadcast moves both sides and can split a hot label.
    by_label = scratch.save(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "labels")
    digest = hashlib.sha256(",".join(map(str, books.components() if books else [])).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``pages`` as web archives, look each URL up in their index and
    read the records back: what each holds, and which repeat another."""
    pages, scratch = load(spark, data_dir, "pages").select("page_id", "url", "html"), Scratch(spark, "archives")
    index = build_index(write_archives(pages, scratch), scratch)
    return read_records(find_captures(pages, index), scratch).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame, scratch: Scratch) -> DataFrame:
    """Every beginning of the ``conversations``, who shares it and what that
    would save, with a digest of the ids that end there."""
    trie = build_trie(turns, scratch, conversations)
    ends = scratch.save(member_digests(trie.members), "digests")
    nodes = scratch.save(trie.nodes, "beginnings")
    same = (nodes["key.a"] == ends["key.a"]) & (nodes["key.b"] == ends["key.b"])
    return nodes.join(ends, same, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
