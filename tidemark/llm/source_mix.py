"""Mix sources to target weights, in blocks of equal numbers of words.

Targets become whole blocks by Sainte-Laguë apportionment, first per source,
then per shard of a source. In each shard the documents are laid end to end in
a seeded order and cut into blocks; the shard's quota takes a run of blocks that
begins at a seeded place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.store import stored

#: Words of a block.
BLOCK = 32
#: Words that a shard of a source holds, about.
SHARD = 1 << 20


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def apportion(votes: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """Add ``quota``: the ``seats`` of each group dealt to its rows by highest quotients.

    A row with ``votes`` v competes for its next seat with v / (2 * k + 1), where
    k is the number of seats it has (Sainte-Laguë); ``order`` settles ties. Only
    quotients near the last seat's are compared: two divisors bound the quota of
    each row from both sides, so about two rows per row are ranked. ``seats`` is
    the same within a group.
    """
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    bounded = (
        votes.withColumn("_total", F.sum("votes").over(whole).cast("double"))
        .withColumn("_rows", F.count("*").over(whole))
        .withColumn("_low", F.when((F.col("seats") > F.col("_rows")) & (F.col("_total") > 0), F.greatest(
            F.lit(0), F.floor(F.col("votes") / F.col("_total") * (F.col("seats") - F.col("_rows") / 2) - 0.5)))
            .otherwise(0).cast("long"))
        .withColumn("_high", F.when(F.col("votes") > 0, F.ceil(
            F.col("votes") / F.col("_total") * (F.col("seats") + F.col("_rows") / 2) + 1.5)).otherwise(0).cast("long"))
        .withColumn("_id", F.row_number().over(whole.orderBy(*order)))
        .withColumn("_open", F.col("seats") - F.sum("_low").over(whole)))
    rivals = F.when(F.col("_high") > F.col("_low"), F.expr("sequence(_low, _high - 1)"))
    ranked = (
        bounded.withColumn("_k", F.explode_outer(rivals))
        .withColumn("_place", F.row_number().over(
            whole.orderBy((F.col("votes") / (2 * F.col("_k") + 1)).desc_nulls_last(), "_id", "_k"))))
    won = F.count(F.when(F.col("_k").isNotNull() & (F.col("_place") <= F.col("_open")), 1))
    return (ranked.groupBy(*votes.columns, "_id", "_low").agg(won.alias("_won"))
            .withColumn("quota", F.col("_low") + F.col("_won")).drop("_id", "_low", "_won"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target): ``share`` of all words, dealt by weight.

    Sources in order of code points, null last, take ``weights`` in turn. A target
    stops at ``most`` times the source's size; what is over goes to the others by
    weight. In order of size per weight the stopped sources come first, so running
    sums give the level at which the rest shares.
    """
    listed = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy(F.lit(0))
    ranked = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.element_at(listed, (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most))))
    filling = everything.orderBy(F.col("cap") / F.col("weight"), "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levelled = ranked.withColumn("level", level)
    free = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return (levelled.withColumn("level", F.min(F.struct(F.when(free.isNotNull(), F.col("cap") / F.col("weight"))
                                                        .otherwise(F.lit(float("inf"))).alias("at"),
                                                        free.alias("level"))).over(everything)["level"])
            .select("source", "source_size",
                    F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target")))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: int = 2, seed: int = 17) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, times, ranges) for every document.

    ``size`` counts the words of the text (0 for null), ``taken`` those that the
    mix takes, repeats counted: at most ``most`` times ``size``. ``target`` is the
    source's (:func:`source_targets`). The mix holds the whole text ``times`` times
    and the words of ``ranges`` (from ``begin`` up to ``end``) once more;
    :func:`mixed_documents` writes them. The same rows and seed give the same mix.
    """
    sizes = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                                    word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes, weights, share, most)
    seats = apportion(
        targets.withColumn("votes", F.col("target"))
        .withColumn("seats", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / BLOCK).cast("long")),
        [], [F.col("source").asc_nulls_last()])
    seats = stored(seats.select("source", "source_size", "target", F.col("quota").alias("seats"),
                                F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD)).alias("n_shards")),
                   "source-quotas")

    draw = F.xxhash64("doc_id", F.lit(seed))
    dealt = (sizes.join(seats.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .withColumn("shard", F.pmod(draw, "n_shards")))
    shards = apportion(
        dealt.groupBy("of", "shard").agg(F.sum("size").alias("votes"), F.first("seats").alias("seats")),
        ["of"], [F.col("shard")])
    quotas = (shards.withColumn("n_blocks", F.ceil(F.col("votes") / BLOCK))
              .select(F.col("of").alias("_of"), F.col("shard").alias("_shard"), "n_blocks",
                      F.least("quota", F.col("n_blocks") * most).alias("quota")))
    placed = dealt.join(quotas, F.col("of").eqNullSafe(F.col("_of")) & (F.col("shard") == F.col("_shard")))
    line = Window.partitionBy("of", "shard").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    placed = placed.withColumn("end", F.sum("size").over(line)).withColumn("begin", F.col("end") - F.col("size"))
    chosen = placed.withColumn("times", F.when(F.col("size") > 0, F.floor(F.col("quota") / F.col("n_blocks")))
                               .otherwise(0).cast("long")).withColumn("ranges", _ranges(seed))
    taken = F.aggregate("ranges", F.col("times") * F.col("size"), lambda total, r: total + r["end"] - r["begin"])
    return chosen.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "times", "ranges")


def _ranges(seed: int) -> Column:
    """Words of a document that are taken once more than all others of its shard.

    The quota takes all blocks as often as it can, and the rest as one run of blocks,
    which may go on at the shard's begin. So only the documents at its two ends are cut.
    """
    whole = F.col("n_blocks") * BLOCK
    first = F.pmod(F.xxhash64(F.lit(seed), "of", "shard"), "n_blocks") * BLOCK
    last = first + F.col("quota") % F.col("n_blocks") * BLOCK

    def within(begin: Column, end: Column) -> Column:
        return F.struct((F.greatest("begin", begin) - F.col("begin")).alias("begin"),
                        (F.least("end", end) - F.col("begin")).alias("end"))

    runs = F.array(within(F.lit(0).cast("long"), last - whole), within(first, F.least(last, whole)))
    return F.filter(runs, lambda r: r["end"] > r["begin"])


def mixed_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents that ``mix`` (of :func:`mix_sources`) takes, with a row for each copy.

    Copies are numbered from 1 in ``mix_copy``, which replaces a column of that name. All
    are whole but the last, whose ``text`` is cut to the words of ``ranges``, with the white
    space after them; if these are its two ends, a line feed stands between. Rows that
    share a ``doc_id``, or have none, are taken alike.
    """
    chosen = mix.groupBy(F.col("doc_id").alias("_of")).agg(F.max(F.struct("times", "ranges")).alias("_taken"))
    words = F.split(F.regexp_replace("text", r"\A[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    parts = F.transform("_taken.ranges", lambda r: F.array_join(
        F.slice(words, (r["begin"] + 1).cast("int"), (r["end"] - r["begin"]).cast("int")), ""))
    whole = F.exists("_taken.ranges", lambda r: (r["begin"] == 0) & (r["end"] >= word_count(F.col("text"))))
    copies = F.col("_taken.times") + (F.size("_taken.ranges") > 0).cast("long")
    cut = (F.col("mix_copy") > F.col("_taken.times")) & ~whole
    return (documents.join(chosen, F.col("doc_id").cast("long").eqNullSafe(F.col("_of")))
            .where(copies > 0).withColumn("mix_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
            .withColumn("text", F.when(cut, F.array_join(parts, "\n")).otherwise(F.col("text")))
            .select(*[c for c in documents.columns if c != "mix_copy"], "mix_copy"))
