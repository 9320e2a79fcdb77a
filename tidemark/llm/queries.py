"""The operators with their usual settings, over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chat_format import conversation_digests, format_turns
from tidemark.llm.decontamination import contamination
from tidemark.llm.exact_dedup import exact_duplicates
from tidemark.llm.exact_search import exact_top_k
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.secret_scan import PATTERNS, secret_spans
from tidemark.llm.site_quality import document_quality
from tidemark.llm.source_mix import mix_sources
from tidemark.llm.token_alignment import token_links
from tidemark.llm.token_counts import token_counts
from tidemark.llm.toxicity import fit_toxicity, toxicity_scores
from tidemark.llm.url_filter import Rule, judge_urls
from tidemark.llm.whitening import whiten

#: What a crawl of these sites takes: English pages only from the listed mirrors.
URL_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return near_duplicate_groups(_table(spark, root, "documents"), percent=85, length=4)


def duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document."""
    return mix_sources(_table(spark, root, "documents")).drop("source", "times", "ranges")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many words of them."""
    found = contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the url rules allow."""
    return judge_urls(_table(spark, root, "pages"), URL_RULES)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document in the vocabulary of 49,408 word pieces."""
    return token_counts(_table(spark, root, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Spans of each document that look like passwords, keys or tokens."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    return secret_spans(_table(spark, root, "documents")).select(
        "doc_id", *map(count, PATTERNS), F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels no model sees."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, by a model fitted on the labels of four fifths."""
    documents = _table(spark, root, "documents")
    model = fit_toxicity(documents, _table(spark, root, "labels").where(~held_out(F.col("doc_id"))))
    return toxicity_scores(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document, by the labels of four fifths; the url of a page ends in its document's number."""
    number = F.regexp_extract("url", r"/([0-9]{1,18})(?:/|\.html)?(?:[?#].*)?$", 1)
    addresses = _table(spark, root, "pages").select(F.nullif(number, F.lit("")).cast("long").alias("doc_id"), "url")
    labels = _table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    return document_quality(_table(spark, root, "documents"), addresses, labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "site_share", "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and describe what the result says."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return conversation_digests(format_turns(conversations, ranks), ranks)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth embedding."""
    return exact_top_k(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding along the four directions of greatest variance, scaled to variance 1."""
    return whiten(_table(spark, root, "embeddings"))


def linked_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of word pieces line up in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_links(_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                       os.path.join(folder, "piece_bpe_32k.model"))
