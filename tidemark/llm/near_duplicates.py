"""Groups of documents whose texts share most of their word shingles.

The join is exact and needs no pair of documents outside a common neighbourhood:

1. Every text becomes its set of shingles. Shingles are ordered by hash. Two
   linked sets share at least ``e`` of the first ``p + e - 1`` shingles of each
   (``p`` is the length in which they must share one), so only those are posted
   to the inverted lists.
2. A text on fewer than ``e`` lists that hold other texts too has no partner.
   Lists are short or long. A text with fewer than ``e`` long lists meets its
   partners on a short one as well and leaves the long ones. A passage that very
   many texts quote hence brings none of them together. Only texts made mostly
   of common shingles stay on long lists.
3. The texts on the lists that begin with the same document form a
   neighbourhood. Large neighbourhoods are cut into chunks that share a few
   anchors. Each chunk is a T-occurrence search (:mod:`overlap_search`) that
   returns the links of a spanning forest, not all pairs.
4. In neighbourhoods of several chunks, most texts are connected by then. Only a
   text on ``e`` lists with texts of other components can still gain a link, and
   only if enough of its whole set is in texts of one size there. This settles
   many near copies that are too different to be linked without comparing them.
   The texts left, but for the component that most of them belong to, are searched
   for among all of them, one pair of chunks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.overlap_search import spanning_links
from tidemark.llm.store import stored
from tidemark.llm.word_hashes import shingle_sets

#: Inverted lists of more documents than this are long.
LONG_LIST = 64
#: Documents of a neighbourhood that one search takes; more are cut into chunks.
CHUNK = 512
#: About so many documents of a neighbourhood are in all of its chunks.
ANCHORS = 16
#: Texts count as of one size when the logarithms of their sizes, times this, have the same whole part.
SIZE_STEPS = 16
#: Ids are broadcast up to this number (8 bytes each), and joined by a shuffle beyond.
BROADCAST_IDS = 1_000_000

_PROFILE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                      ("posted", pa.list_(pa.int64()))])
_PROFILE_DDL = "doc_id long, n_shingles long, set_key binary, posted array<long>"
_SETS = pa.schema([("doc_id", pa.int64()), ("shingles", pa.binary())])


def prefix_length(size: int, percent: int) -> int:
    """So many first shingles of a set hold one of any linked set at least."""
    return size - -(-percent * size // 100) + 1


def _sets(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, np.ndarray]]:
    return zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), length))


def _profiles(length: int, percent: int):
    def run(batches):
        seen = set()  # of equal sets in a task, one is posted; bounded by the task's input
        for batch in batches:
            rows = []
            for doc_id, members in _sets(batch, length):
                key = xxhash.xxh3_128_digest(members)
                posted = []
                if len(members) and key not in seen:
                    seen.add(key)
                    posted = members[:2 * prefix_length(len(members), percent) - 1].view(np.int64)
                rows.append((doc_id, len(members), key, posted))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), _PROFILE.types)], schema=_PROFILE)
    return run


def _shingle_sets(length: int):
    def run(batches):
        for batch in batches:
            rows = [(i, s.tobytes()) for i, s in _sets(batch, length)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), _SETS.types)], schema=_SETS)
    return run


def _needed(percent: int) -> Column:
    """So many posted shingles a text of ``n_shingles`` shares with any partner at least.

    The smallest partner has ``percent`` of the size and counts by its own prefix.
    """
    partner = F.ceil(F.col("n_shingles") * percent / 100)
    return partner - F.ceil(partner * percent / 100) + 1


def _lists(profiles: DataFrame) -> DataFrame:
    """(shingle, doc_id, n): the inverted lists of ``n`` documents, two at least."""
    posted = profiles.select("doc_id", F.explode("posted").alias("shingle"))
    shared = posted.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    return stored(posted.join(shared, "shingle"), "lists")


def _neighbours(on_lists: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """(hub, doc_id): the documents of each neighbourhood, its hub included."""
    needed = _needed(percent)
    is_long = F.col("n") > LONG_LIST
    able = (on_lists.groupBy("doc_id").agg(F.count("*").alias("n_lists"), F.count_if(is_long).alias("n_long"))
            .join(profiles.select("doc_id", "n_shingles"), "doc_id").where(F.col("n_lists") >= needed)
            .select("doc_id", (F.col("n_long") >= needed).alias("common"),
                    F.greatest(F.lit(0), F.floor((needed - 1 - F.col("n_long")) / 2)).alias("spare")))
    used = stored(on_lists.join(able, "doc_id").where(~is_long | F.col("common")).select("shingle", "doc_id", "spare"),
                  "used-lists")
    hubs = used.groupBy("shingle").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    # Partners meet on more lists than either may miss, so each text leaves the hubs of its fewest lists.
    fewest = Window.partitionBy("doc_id").orderBy("n", "hub")
    return (used.join(hubs.drop("n"), "shingle").groupBy("hub", "doc_id", "spare").agg(F.count("*").alias("n"))
            .withColumn("missed", F.sum("n").over(fewest)).where("missed > spare").select("hub", "doc_id"))


def _chunks(members: DataFrame) -> DataFrame:
    """Deal each neighbourhood's documents to chunks, anchors to all of them.

    The sizes are stored, so that the join can split a large neighbourhood over tasks.
    """
    members = stored(members, "members")
    sizes = stored(members.groupBy("hub").agg(F.count("*").alias("n")).where("n > 1"), "neighbourhood-sizes")
    draw = F.xxhash64("doc_id", "hub")
    return (members.join(sizes, "hub")
            .withColumn("n_chunks", F.ceil(F.col("n") / CHUNK))
            .withColumn("own", F.pmod(draw, "n_chunks"))
            .withColumn("anchor", F.pmod(F.shiftright(draw, 20), "n") < ANCHORS))


def _in_chunks(dealt: DataFrame, everywhere) -> DataFrame:
    """A row for each chunk that a document is in."""
    chunks = F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col("n_chunks") - 1)).otherwise(F.array("own"))
    return dealt.withColumn("chunk", F.explode(chunks))


def _search(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in rows.groupby(["hub", "chunk"], sort=False):
            ids = block["doc_id"].tolist()
            sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
            found += [(ids[a], ids[b]) for a, b in spanning_links(sets, block["component"].tolist(), percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return run


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Search each (hub, chunk) of ``members``; small ones share a call, about CHUNK rows each."""
    packs = max(1, members.count() // CHUNK)
    return (members.join(sets, "doc_id")
            .groupBy(F.pmod(F.xxhash64("hub", "chunk"), F.lit(packs)).alias("pack"))
            .applyInPandas(_search(percent), "a long, b long"))


def _sent(ids: DataFrame) -> DataFrame:
    """``ids``, to be broadcast if they are few enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _equal_sets(profiles: DataFrame) -> DataFrame:
    """(doc_id, component) of the documents that share their whole set with others.

    The keys are stored, so that the join can split one set of very many documents over tasks.
    """
    keys = (profiles.where("n_shingles > 0").groupBy("set_key")
            .agg(F.min("doc_id").alias("component"), F.count("*").alias("n")).where("n > 1"))
    return stored(profiles.join(stored(keys.drop("n"), "equal-keys"), "set_key").select("doc_id", "component"),
                  "equal-sets")


def _with_component(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``component``: the one in ``known``, or the document itself."""
    return rows.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def near_duplicate_groups(documents: DataFrame, percent: int = 80, length: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    A text's words lie between white space, A-Z count as a-z. Its set holds
    each run of ``length`` words once; a shorter text is one run; a null text
    or one without words has an empty set and no link. Two documents are linked
    when the shared shingles are ``percent`` of all their shingles or more.
    ``component_id`` is the smallest ``doc_id`` reached over links, the
    document itself included. ``doc_id`` must be unique; other columns are
    ignored. Shingles are compared by 64-bit hashes.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(texts.mapInArrow(_profiles(length, percent), _PROFILE_DDL), "shingle-profiles")
    equal_to = _equal_sets(profiles)
    posting = profiles.where("size(posted) > 0")
    on_lists = _lists(posting)
    dealt = stored(_chunks(_neighbours(on_lists, posting, percent)), "neighbourhoods")

    sets = stored(texts.join(_sent(dealt.select("doc_id").distinct()), "doc_id", "left_semi")
                  .mapInArrow(_shingle_sets(length), "doc_id long, shingles binary"), "shingle-sets")

    members = _with_component(_in_chunks(dealt, F.col("anchor")), equal_to)
    links = stored(_links(members, sets, percent), "near-links").union(equal_to.where("doc_id != component"))
    cut = dealt.where("n_chunks > 1")
    if not cut.isEmpty():
        cut = cut.join(profiles.select("doc_id", "n_shingles"), "doc_id")
        links = stored(components(links), "known-groups")
        placed = _with_component(cut, links.toDF("doc_id", "component"))
        unsettled = _unsettled(placed, posting, sets, percent)
        links = links.union(_links_between_chunks(unsettled, sets, percent))
    return (profiles.select("doc_id", "n_shingles")
            .join(components(links).toDF("doc_id", "component_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _unsettled(placed: DataFrame, posting: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``placed`` whose document may have a link to another component."""
    here = stored(placed.select("doc_id", "component").distinct(), "placed")
    lists = stored(posting.join(_sent(here), "doc_id")
                   .select("doc_id", "n_shingles", "component", F.explode("posted").alias("shingle")), "placed-lists")
    mixed = stored(lists.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low != high").select("shingle"), "mixed-lists")
    able = (lists.join(mixed, "shingle").groupBy("doc_id", "n_shingles", "component")
            .agg(F.count("*").alias("n_mixed")).where(F.col("n_mixed") >= _needed(percent)).drop("n_mixed"))
    able = _within_reach(stored(able, "able"), sets, percent)
    return stored(placed.join(able, "doc_id", "left_semi"), "unsettled")


def _set_members(batches):
    for batch in batches:
        members = [np.frombuffer(s, np.int64) for s in batch.column("shingles").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(members, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "component", "members"])


def _within_reach(able: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id): the documents of ``able`` with enough shingles in other components for a link.

    The shingles are counted by the size of the texts that they are also in, as a
    link needs more of them the larger the partner is. A document that drops out is
    no partner for the others either, so this repeats while it drops many. Documents
    are dropped with their whole sets, before these are taken apart.
    """
    whole = stored(able.join(sets, "doc_id").select("doc_id", "n_shingles", "component", "shingles")
                   .mapInArrow(_set_members, "doc_id long, n_shingles long, component long, members array<long>"),
                   "sets-left")
    before = able.count()
    while True:
        members = whole.select("doc_id", "n_shingles", "component", F.explode("members").alias("shingle"))
        size = F.floor(F.log("n_shingles") * SIZE_STEPS).alias("size")
        others = stored(members.groupBy("shingle", size)
                        .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                             F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most")), "lists-by-size")
        left = stored(members.join(others, "shingle")
                      .where("low != component or high != component")
                      .where((F.col("most") * 100 >= F.col("n_shingles") * percent)
                             & (F.col("n_shingles") * 100 >= F.col("least") * percent))
                      .groupBy("doc_id", "n_shingles", "size")
                      .agg(F.count("*").alias("shared"), F.min("least").alias("least"))
                      .where(F.col("shared") * (100 + percent) >= (F.col("n_shingles") + F.col("least")) * percent)
                      .select("doc_id").distinct(), "left")
        now = left.count()
        if now == 0 or now > 0.9 * before:
            return left
        whole, before = stored(whole.join(_sent(left), "doc_id", "left_semi"), "sets-left"), now


def _links_between_chunks(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of documents that lie in different chunks and aren't connected yet.

    Of two such documents, one at least is outside the component that most
    documents of the neighbourhood in ``placed`` belong to.
    """
    counts = placed.groupBy("hub", "component").agg(F.count("*").alias("rows"))
    largest = stored(counts.groupBy("hub").agg(F.max_by("component", F.struct("rows", "component")).alias("largest")),
                     "largest-components")
    placed = placed.join(largest, "hub").withColumn("outside", F.col("component") != F.col("largest"))
    pairs = stored(_chunk_pairs(placed, percent), "chunk-pairs")
    sets = sets.join(_sent(pairs.select("doc_id").distinct()), "doc_id", "left_semi")
    return (pairs.join(sets, "doc_id").groupBy("hub", "first", "outside", "second")
            .applyInPandas(_search_pair(percent), "a long, b long"))


def _chunk_pairs(placed: DataFrame, percent: int) -> DataFrame:
    """(hub, first, outside, second, side, doc_id, component): the documents of each pair of chunks to search.

    Documents outside the largest component, and those in it, are cut into
    chunks by size. Each chunk of the former meets itself, those after it and all
    of the latter, but for chunks whose sizes are too far apart for a link.
    """
    by_size = Window.partitionBy("hub", "outside").orderBy("n_shingles", "doc_id")
    parts = stored(placed.select("hub", "outside", "doc_id", "component", "n_shingles",
                                 F.floor((F.row_number().over(by_size) - 1) / CHUNK).alias("part")), "parts")
    sizes = stored(parts.groupBy("hub", "outside", "part")
                   .agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high")), "part-sizes")
    firsts = sizes.where("outside").select("hub", F.col("part").alias("first"), F.col("low").alias("from"),
                                           F.col("high").alias("to"))
    pairs = (firsts.join(sizes.withColumnRenamed("part", "second"), "hub")
             .where(~F.col("outside") | (F.col("second") >= F.col("first")))
             .where((F.col("to") * 100 >= F.col("low") * percent) & (F.col("high") * 100 >= F.col("from") * percent))
             .select("hub", "first", "outside", "second"))
    columns = ["hub", "first", "outside", "second", "side", "doc_id", "component"]
    left = (parts.where("outside").drop("outside").withColumnRenamed("part", "first")
            .join(pairs, ["hub", "first"]).withColumn("side", F.lit(0)))
    right = (parts.withColumnRenamed("part", "second")
             .join(pairs.where(~F.col("outside") | (F.col("first") != F.col("second"))), ["hub", "outside", "second"])
             .withColumn("side", F.lit(1)))
    return left.select(columns).union(right.select(columns))


def _search_pair(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("side", kind="stable")
        ids, split = rows["doc_id"].tolist(), int((rows["side"] == 0).sum())
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        found = spanning_links(sets, rows["component"].tolist(), percent, split if split < len(ids) else None)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"], dtype="int64")
    return run
