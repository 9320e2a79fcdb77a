"""Find benchmark passages in documents with a positional inverted index.

Postings (document, term, position) are stored for the rarest terms of every
benchmark window only. A posting and the term's place in the item give the
offset at which the item would lie over the document; a passage shows as
several rare terms that agree on the offset. Only there are the full words
compared. Common terms are never looked up, so a word that a third of the
corpus repeats costs nothing.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.store import stored

#: Words of a window; an item of fewer is one window.
WINDOW = 10
#: So many of the rarest terms of a window must agree on an offset.
RARE_TERMS = 2
#: Offsets that differ by this at most are near each other.
SLOP = 5
#: Tables of terms or ids are broadcast up to this many rows, and joined by a shuffle beyond.
BROADCAST_ROWS = 500_000

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")


def _lowered(words: Column) -> Column:
    """The words as one text, with A-Z (and no other letter) in lower case."""
    return F.translate(F.array_join(words, " "), string.ascii_uppercase, string.ascii_lowercase)


def _sized(small: DataFrame) -> DataFrame:
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small


def rare_terms(texts: DataFrame, items: DataFrame) -> DataFrame:
    """(term, item_id, place, needed): the terms of ``items`` worth an index.

    Counts every term of the items over all of ``texts`` and marks the
    :data:`RARE_TERMS` rarest of each window. ``needed`` is the number that agree
    where a window of the item occurs.
    """
    placed = items.select("item_id", "n_item_words", F.posexplode("item_words").alias("place", "word"))
    placed = placed.select("item_id", "n_item_words", "place", F.lower("word").alias("term"))
    counts = (texts.select(F.explode("words").alias("word")).select(F.lower("word").alias("term"))
              .join(_sized(placed.select("term").distinct()), "term").groupBy("term").agg(F.count("*").alias("n")))
    first = F.greatest(F.lit(0), F.col("place") - WINDOW + 1)
    last = F.greatest(F.lit(0), F.least("place", F.col("n_item_words") - WINDOW))
    in_window = Window.partitionBy("item_id", "window").orderBy(F.coalesce("n", F.lit(0)), "place")
    return (placed.join(counts, "term", "left").withColumn("window", F.explode(F.sequence(first, last)))
            .withColumn("rank", F.row_number().over(in_window)).where(F.col("rank") <= RARE_TERMS)
            .select("term", "item_id", "place", F.least(F.lit(RARE_TERMS), "n_item_words").alias("needed"))
            .distinct())


def index_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, term, position, n_words) for each occurrence of ``terms``, stored.

    The last word of a document is always listed (its term is null if not
    asked for), so that the index also knows the length of each text.
    """
    wanted = _sized(terms.select("term").distinct().withColumn("indexed", F.lit(True)))
    return stored(
        texts.select("doc_id", F.size("words").alias("n_words"), F.posexplode("words").alias("position", "word"))
        .withColumn("term", F.lower("word")).join(wanted, "term", "left")
        .where(F.col("indexed") | (F.col("position") == F.col("n_words") - 1))
        .select("doc_id", F.when(F.col("indexed"), F.col("term")).alias("term"), "position", "n_words"),
        "postings")


def passages(documents: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Occurrences of benchmark passages, near matches, and the length of each text.

    * phrases (doc_id, item_id, begin, length): each place where a window of
      the item occurs word by word.
    * near (doc_id, item_id): the item's rare terms occur as close together as in
      a window, up to :data:`SLOP` words off, in any order.
    * lengths (doc_id, n_words), without texts that have no word.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as
    a-z. Null texts have no words. ``item_id`` may repeat: its rows are one item each.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _words(F.col("text")).alias("words"))
    items = stored(
        benchmark.select("item_id", _words(F.col("text")).alias("item_words"))
        .withColumn("n_item_words", F.size("item_words")).where("n_item_words > 0")
        .select(F.struct(F.monotonically_increasing_id().alias("row"), F.col("item_id").cast("string").alias("id"))
                .alias("item_id"), "item_words", "n_item_words"), "items")
    terms = stored(rare_terms(texts, items), "rare-terms")
    postings = index_terms(texts, terms)

    aligned = (postings.where("term is not null").join(_sized(terms), "term")
               .select("doc_id", "item_id", "place", "needed", (F.col("position") - F.col("place")).alias("offset")))
    places = stored(aligned.groupBy("doc_id", "item_id", "offset", "needed").agg(F.count("*").alias("n"))
                    .where("n >= needed").select("doc_id", "item_id", "offset"), "passage-places")
    cells = F.array(F.floor(F.col("offset") / (2 * SLOP)) * 2, F.floor(F.col("offset") / (2 * SLOP) + 0.5) * 2 + 1)
    near = (aligned.withColumn("cell", F.explode(cells)).groupBy("doc_id", "item_id", "cell", "needed")
            .agg(F.count_distinct("place").alias("n")).where("n >= needed")
            .select("doc_id", F.col("item_id.id").alias("item_id")).distinct())

    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        _sized(places.select("doc_id").distinct()), "doc_id", "left_semi")
    begin = F.col("offset") + F.col("window")
    length = F.least(F.lit(WINDOW), "n_item_words")
    phrases = (
        found.select("doc_id", _words(F.col("text")).alias("words")).join(places, "doc_id").join(items, "item_id")
        .withColumn("window", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.col("n_item_words") - WINDOW))))
        .where((begin >= 0) & (begin + length <= F.size("words")))
        .where(_lowered(F.slice("words", begin + 1, length)) == _lowered(F.slice("item_words", F.col("window") + 1, length)))
        .select("doc_id", F.col("item_id.id").alias("item_id"), begin.alias("begin"), length.alias("length")))
    lengths = postings.groupBy("doc_id").agg(F.max("n_words").cast("long").alias("n_words"))
    return phrases, near, lengths


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document is benchmark text, one row per document.

    ``n_words`` words, of which ``n_hit`` lie in an occurrence of a benchmark
    window; ``items``, the ids (text, sorted) of the items with occurrences; and
    ``n_near``, the number of items that match by proximity.
    """
    phrases, near, lengths = passages(documents, benchmark)
    phrases = stored(phrases, "passages")
    hit = (phrases.select("doc_id", F.explode(F.expr("sequence(begin, begin + length - 1)")).alias("position"))
           .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    items = phrases.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    close = near.groupBy("doc_id").agg(F.count("*").alias("n_near"))
    none = F.lit(0).cast("long")
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"))
            .join(lengths, "doc_id", "left").join(hit.join(items, "doc_id"), "doc_id", "left")
            .join(close, "doc_id", "left")
            .select("doc_id", F.coalesce("n_words", none).alias("n_words"), F.coalesce("n_hit", none).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("n_near", none).alias("n_near")))
