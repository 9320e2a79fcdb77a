"""Judge documents by the site that they come from and by the look of their text.

The share of good documents on a site is estimated by hierarchical empirical
Bayes: a host is drawn towards all hosts, a section of its paths towards its
host, each as strongly as the labels show that such groups are alike. A section
with few labels thus says what its host says, and a new host what all say. That
share is the prior of each document; its text moves it by naive Bayes over the
shares of capitals, signs and distinct words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import stored

#: Steps that a share from 0 to 1 is told apart in.
LEVELS = 50
#: Correlation of the labels in a group, at least and at most.
ALIKE = (1e-4, 0.99)
SIGNALS = ("capitals", "signs", "distinct_words")


def _signals(text: Column) -> list[Column]:
    """Level of each of :data:`SIGNALS`; null without words."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    shares = (F.regexp_count(text, F.lit(r"\p{Lu}")) / F.length(text),
              F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\s]")) / F.length(text),
              F.size(F.array_distinct(words)) / F.size(words))
    return [F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.floor(share * LEVELS)).cast("int").alias(name)
            for name, share in zip(SIGNALS, shares)]


def _towards(groups: DataFrame, mean: Column) -> DataFrame:
    """Add ``share``: good labels of each group (``good`` of ``n``), drawn towards its ``mean``.

    Labels in a group correlate by r when the counts vary by 1 + (n - 1) r times
    what chance gives; the mean then weighs as much as 1 / r - 1 labels.
    """
    chance = F.col("n") * mean * (1 - mean)
    alike = groups.agg((F.sum((F.col("good") - F.col("n") * mean) ** 2 - chance)
                        / F.nullif(F.sum(chance * (F.col("n") - 1)), F.lit(0.0))).alias("r")).first()["r"]
    weight = 1 / min(max(alike or 0.0, ALIKE[0]), ALIKE[1]) - 1
    return groups.withColumn("share", (F.col("good") + weight * mean) / (F.col("n") + weight))


def site_shares(places: DataFrame, labels: DataFrame, overall: float) -> DataFrame:
    """(host, section, share) for every section in ``places`` (doc_id, host, section).

    ``labels`` are (doc_id, quality), one row per document.
    """
    counted = (places.join(labels, "doc_id", "left").groupBy("host", "section")
               .agg(F.count("quality").alias("n"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good")))
    sections = stored(counted, "sections")
    hosts = _towards(sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), F.lit(overall))
    within = sections.join(hosts.select("host", F.col("share").alias("of_host")), "host")
    return _towards(within, F.col("of_host")).select("host", "section", "share")


def _evidence(signals: DataFrame, labels: DataFrame) -> list[Column]:
    """Log likelihood ratio of good against bad for the level of each signal."""
    marked = signals.join(labels, "doc_id")
    counts = (marked.select("quality", F.explode(F.array(*[
        F.struct(F.lit(k).alias("signal"), F.col(s).alias("level")) for k, s in enumerate(SIGNALS)])).alias("at"))
        .where("at.level is not null").groupBy("at.signal", "at.level", "quality").count().collect())
    seen = [[[1] * (LEVELS + 1) for _ in SIGNALS] for _ in range(2)]
    for signal, level, quality, n in counts:
        seen[quality][signal][level] += n
    return [F.coalesce(F.get(F.array(*[F.lit(math.log(g / sum(good)) - math.log(b / sum(bad)))
                                       for g, b in zip(good, bad)]), F.col(name)), F.lit(0.0))
            for name, bad, good in zip(SIGNALS, *seen)]


def document_quality(documents: DataFrame, addresses: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, site_share, score) for every document; ``score`` is how likely it is good.

    ``addresses`` are (doc_id, url): a document may have none or several, whose
    sites then count alike. ``labels`` have quality (0 or 1); null ones are left
    out, and of repeated ones the smaller counts.
    """
    key = F.col("doc_id").cast("long").alias("doc_id")
    labels = stored(labels.where("quality is not null and doc_id is not null").groupBy(key)
                    .agg(F.min("quality").cast("int").alias("quality")), "quality-labels")
    n, good = labels.agg(F.count("*"), F.coalesce(F.sum("quality"), F.lit(0))).first()
    overall = (good + 1) / (n + 2)

    places = stored(addresses.where("doc_id is not null").select(
        key, F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)).alias("host"),
        F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*/([^/?#]+)/", 1).alias("section"))
        .where("host != ''").distinct(), "places")
    sites = (places.join(site_shares(places, labels, overall), ["host", "section"])
             .groupBy("doc_id").agg(F.avg("share").alias("site_share")))

    signals = stored(documents.select(key, *_signals(F.col("text"))), "quality-signals")
    share = F.coalesce("site_share", F.lit(overall))
    odds = sum(_evidence(signals, labels), F.log(share / (1 - share)))
    return signals.join(sites, "doc_id", "left").select("doc_id", share.alias("site_share"),
                                                        (1 / (1 + F.exp(-odds))).alias("score"))
