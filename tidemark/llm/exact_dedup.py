"""Exact duplicates by full text, safe against texts with very many copies.

Copies are combined three times, always by digest *and* full text: within each
task (Spark's partial aggregation), within salted parts of a digest group, and
over all salts. A text that a third of all rows share thus reaches any task as
one row per salt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import stored

#: Parts that the copies of one text are first merged in.
SALTS = 32


def normalized_text(text: Column) -> Column:
    """Each run of white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_duplicates(documents: DataFrame, digest: Callable[[Column], Column] = _sha256) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every document.

    Texts are equal when they are the same after :func:`normalized_text`. Of
    equal texts the row with the smallest ``doc_id`` (unique) is kept. ``digest``
    only deals rows out: texts that share a digest by chance stay apart.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             normalized_text(F.col("text")).alias("content"))
    texts = texts.withColumn("digest", digest(F.col("content")))
    salted = (texts.groupBy("digest", F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("salt"), "content")
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    combined = (salted.groupBy("digest", "content")
                .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
                .withColumn("text_sha256", F.sha2("content", 256)))
    groups = stored(combined.drop("content"), "text-groups")
    if groups.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").isEmpty():
        placed = texts.select("doc_id", "digest").join(groups, "digest")
    else:  # different texts share a digest, so that only the full text tells their groups apart
        placed = texts.join(combined, ["digest", "content"])
    return placed.select("doc_id", "keep_id", "group_size",
                         (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def without_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that :func:`exact_duplicates` keeps, with all their columns."""
    kept = exact_duplicates(documents).where("kept").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi").select(*documents.columns)
