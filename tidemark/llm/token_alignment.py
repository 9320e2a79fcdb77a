"""Align the tokens of two tokenizers over the same texts.

Both encode a text to bytes, so their tokens end at byte offsets. Offsets where
tokens of both end cut the text into groups: the smallest pieces that both can
spell. Tokens of one group are linked.

All texts of a batch are merged in lockstep. The state is one vector of positions
in the first tokenizer's tokens and one in the second's; each step advances, in
every text, the side that is behind, and notes a cut where both are level. Texts
that are finished leave the vectors. Long texts are entered at several places.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.store import stored

#: Tokens after which a long text is entered again, about.
LANE = 256
#: Bytes of the texts that are merged together, about; each takes some 200 bytes of memory.
MERGED = 1 << 20
#: Pairs of linked ids that are broadcast (some 20 bytes each); more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000

#: Characters of parts whose tokens a Python worker remembers.
REMEMBERED = 5_000_000
#: New parts that are encoded together.
RUN = 500
#: Tokens of one side up to which all groups of a batch are paired token by token.
SMALL_GROUP = 64
#: A space after another character that isn't white space.
_SPACE = re.compile(r" (?<=\S )")
#: Ids are below 2^20.
_ID = (1 << 20) - 1

_ALIGNED = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("groups_sha256", pa.string()),
    ("links", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])))])
_ALIGNED_DDL = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                "links array<struct<a:int,b:int,n:long>>")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Bytes that print stand for themselves, the others follow from U+0100 on.
    """
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Encodes parts of texts, each after a space, and knows the bytes of every id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], spelled: list[bytes]):
        self.encode, self.spelled = encode, spelled
        self.lengths = np.array([len(s) for s in spelled], np.int64)
        names = [str(k) for k in range(len(spelled))]
        self.named = np.array([[n + mark for n in names] for mark in ",|;"], object)  # by what follows the id

    @classmethod
    def byte_level(cls, specification: str) -> "Vocabulary":
        """A byte-level vocabulary of the ``tokenizers`` library; special strings in texts are ordinary text."""
        tokenizer, letters = Tokenizer.from_str(specification), byte_letters()
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        entries = [tokenizer.id_to_token(k) or "" for k in range(tokenizer.get_vocab_size())]
        return cls(lambda parts: [e.ids for e in tokenizer.encode_batch_fast([" " + p for p in parts], add_special_tokens=False)],
                   [bytes(letters.get(c, 0) for c in e) for e in entries])

    @classmethod
    def pieces(cls, model: bytes) -> "Vocabulary":
        """A ``sentencepiece`` model that puts a space before each text, and begins words with it."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [processor.id_to_piece(k) for k in range(processor.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has pieces that reach from one word into the next")
        space = [processor.piece_to_id("▁")]  # the library gives no token for an empty part
        return cls(lambda parts: [i if p else space for p, i in zip(parts, processor.encode(parts, num_threads=1))],
                   [bytes([int(p[3:-1], 16)]) if processor.is_byte(k) else p.replace("▁", " ").encode()
                    for k, p in enumerate(pieces)])

    def spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self.spelled.__getitem__, ids))


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of the sizes in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _picked(values: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The values of ``rows`` in turn, where row after row has so many of ``values`` as ``sizes`` says."""
    begins, n = np.cumsum(sizes) - sizes, sizes[rows]
    return values[np.repeat(begins[rows], n) + _within(n)]


class _Numbered(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class PairEncoder:
    """Token ids of texts in two vocabularies.

    No token of either reaches over a space that follows another character, so the
    parts between such spaces are encoded once and remembered.
    """

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.sides = (a, b)
        self.known = _Numbered()
        self.letters = 0
        self.exact = np.zeros(0, bool)
        self.used = np.zeros(0, np.int64)
        self.tokens = [np.zeros(0, np.int64), np.zeros(0, np.int64)]
        self.sizes = [np.zeros(0, np.int64), np.zeros(0, np.int64)]

    def _forget(self) -> None:
        """Forget the parts that were used once, or all if that doesn't free half of the memory."""
        keep = self.used > 1
        parts = [part for part, kept in zip(self.known, keep.tolist()) if kept]
        self.letters = sum(map(len, parts))
        if 2 * self.letters > REMEMBERED:
            keep[:], parts, self.letters = False, [], 0
        self.known = _Numbered(zip(parts, range(len(parts))))
        self.tokens = [tokens[np.repeat(keep, sizes)] for tokens, sizes in zip(self.tokens, self.sizes)]
        self.sizes = [sizes[keep] for sizes in self.sizes]
        self.exact, self.used = self.exact[keep], np.zeros(len(parts), np.int64)

    def _spelled(self, parts: list[str], runs: Sequence[np.ndarray]) -> Iterator[tuple[np.ndarray, list[np.ndarray], bool]]:
        """(run, ids of A and B, whether both spell it) for parts joined as in a text; a run holds their places."""
        texts = [" ".join([parts[k] for k in run]) for run in runs]
        for run, text, *both in zip(runs, texts, *(side.encode(texts) for side in self.sides)):
            exact = all(side.spell(ids) == (" " + text).encode() for side, ids in zip(self.sides, both))
            yield run, [np.array(ids, np.int64) for ids in both], exact

    def _learn(self, parts: list[str]) -> None:
        """Encode parts in runs; those of a run that isn't spelled exactly, one by one.

        So is a part that ends in white space, as tokens could reach from it into the next.
        """
        joins = np.array([part[-1:].strip() != "" for part in parts], bool)
        places, alone = np.flatnonzero(joins), [np.flatnonzero(~joins)]
        in_bytes = pc.binary_length(pa.array(parts, pa.string())).to_numpy() + 1  # with the space before
        order, exact, tokens, sizes = [], [], ([], []), ([], [])
        for run, both, spelled in self._spelled(parts, [places[k:k + RUN] for k in range(0, len(places), RUN)]):
            if not spelled:
                alone.append(run)
                continue
            order.append(run)
            exact.append(np.ones(len(run), bool))
            for k, ids in enumerate(both):
                stops = np.searchsorted(np.cumsum(self.sides[k].lengths[ids]), np.cumsum(in_bytes[run])) + 1
                tokens[k].append(ids)
                sizes[k].append(np.diff(stops, prepend=0))
        for run, both, spelled in self._spelled(parts, np.concatenate(alone)[:, None]):
            order.append(run)
            exact.append([spelled])
            for k, ids in enumerate(both):
                tokens[k].append(ids)
                sizes[k].append([len(ids)])
        order = np.argsort(np.concatenate(order))
        self.exact = np.append(self.exact, np.concatenate(exact)[order])
        self.used = np.append(self.used, np.zeros(len(parts), np.int64))
        for k in range(2):
            n = np.concatenate(sizes[k])
            self.tokens[k] = np.append(self.tokens[k], _picked(np.concatenate(tokens[k]), n, order))
            self.sizes[k] = np.append(self.sizes[k], n[order])
        self.letters += sum(map(len, parts))

    def __call__(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and for B: the ids of all texts in a row, and their number in each.

        Empty texts and those that either side doesn't spell exactly have none.
        """
        if self.letters > REMEMBERED:
            self._forget()
        parts = [_SPACE.split(t) if t else [] for t in texts]
        sizes = np.array([len(p) for p in parts], np.int64)
        rows = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64, sizes.sum())
        if len(self.known) > len(self.exact):
            self._learn(list(islice(self.known, len(self.exact), None)))
        self.used += np.bincount(rows, minlength=len(self.used))
        text = np.repeat(np.arange(len(texts)), sizes)
        exact = np.bincount(text, ~self.exact[rows], len(texts)) == 0
        rows, text = rows[exact[text]], text[exact[text]]
        found = []
        for tokens, lengths in zip(self.tokens, self.sizes):
            found.append((_picked(tokens, lengths, rows), np.bincount(text, lengths[rows], len(texts)).astype(np.int64)))
        return found


def _lanes(ends: np.ndarray, others: np.ndarray, lane: int) -> Iterator[tuple[int, int]]:
    """Places (in either list of ends) at which a text can be entered: right after a common end.

    From every ``lane``-th token on, the first one that ends where one of the others does.
    """
    yield 0, 0
    at = lane
    while at < len(ends):
        window = ends[at:at + lane]
        place = np.searchsorted(others, window)
        common = np.flatnonzero(others[np.minimum(place, len(others) - 1)] == window)
        if len(common) and at + common[0] + 1 < len(ends):
            yield at + int(common[0]) + 1, int(place[common[0]]) + 1
        at += lane


def common_ends(ends_a: list[np.ndarray], ends_b: list[np.ndarray], lane: int = LANE) -> tuple[np.ndarray, np.ndarray]:
    """Tokens after which groups end, as positions in all of A's and all of B's tokens, in order.

    ``ends_a`` and ``ends_b`` hold the end offsets of each text's tokens; both sides
    of a text end at the same offset. Texts without tokens have no group.
    """
    starts_a, starts_b = (np.cumsum([0, *map(len, ends)]) for ends in (ends_a, ends_b))
    entries = np.array([(starts_a[k] + i, starts_b[k] + j) for k, (a, b) in enumerate(zip(ends_a, ends_b)) if len(a)
                        for i, j in _lanes(a, b, lane)], np.int64).reshape(-1, 2)
    flat_a, flat_b = (np.concatenate([*ends, np.zeros(0, np.int64)]) for ends in (ends_a, ends_b))
    a, b = entries.T.copy()
    stop = np.append(a[1:], len(flat_a))
    cuts = []
    while len(a):
        ahead = flat_a[a] - flat_b[b]
        level = ahead == 0
        cuts.append((a[level], b[level]))
        a = a + (ahead <= 0)
        b = b + (ahead >= 0)
        running = a < stop
        if not running.all():
            a, b, stop = a[running], b[running], stop[running]
    if not cuts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut_a, cut_b = (np.concatenate(side) for side in zip(*cuts))
    return np.sort(cut_a), np.sort(cut_b)


def _counted(group: np.ndarray, ids: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of each group, their numbers in it, and how many ids each group has; distinct ones if groups are large."""
    sizes = np.bincount(group, minlength=n_groups)
    if sizes.max(initial=0) <= SMALL_GROUP:
        return ids, np.ones(len(ids), np.int64), sizes
    keys, counts = np.unique(group << 20 | ids, return_counts=True)
    return keys & _ID, counts, np.bincount(keys >> 20, minlength=n_groups)


def linked_ids(text: np.ndarray, group_a: np.ndarray, ids_a: np.ndarray, group_b: np.ndarray, ids_b: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, a, b, n): how many links of a text join the ids a and b.

    ``text`` holds the text of each group. Ids of large groups are counted before they
    are paired, so that very many equal tokens stay few pairs.
    """
    a, n_a, size_a = _counted(group_a, ids_a, len(text))
    b, n_b, size_b = _counted(group_b, ids_b, len(text))
    pairs = size_a * size_b
    within, width = _within(pairs), np.repeat(size_b, pairs)
    left = np.repeat(np.cumsum(size_a) - size_a, pairs) + within // width
    right = np.repeat(np.cumsum(size_b) - size_b, pairs) + within % width
    keys = np.repeat(text, pairs) << 40 | a[left] << 20 | b[right]
    order = np.argsort(keys)
    keys, n = keys[order], (n_a[left] * n_b[right])[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, n = keys[first], np.add.reduceat(n, first) if len(first) else n
    return keys >> 40, keys >> 20 & _ID, keys & _ID, n


def align(texts: list[str], encoder: PairEncoder) -> dict[str, list]:
    """The columns of :func:`aligned_tokens` for some texts, but ``doc_id``."""
    a, b = encoder.sides
    (flat_a, n_a), (flat_b, n_b) = encoder(texts)
    ends = []
    for side, flat, n in ((a, flat_a, n_a), (b, flat_b, n_b)):
        total, stops = np.cumsum(side.lengths[flat]), np.cumsum(n)
        ends.append(np.split(total, stops[:-1]))  # counted on from text to text, alike on both sides
    last_a, last_b = common_ends(*ends)
    sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    text = np.searchsorted(np.cumsum(n_a), last_a, "right")
    group_a, group_b = (np.repeat(np.arange(len(text)), sizes) for sizes in (sizes_a, sizes_b))
    n_groups = np.bincount(text, minlength=len(texts))

    # A's tokens of a group, then B's: each is moved by the tokens of the other side before it.
    written = np.empty(len(flat_a) + len(flat_b), object)
    for v, flat, group, before, last, mark in ((a, flat_a, group_a, last_b + 1 - sizes_b, last_a, 1),
                                               (b, flat_b, group_b, last_a + 1, last_b, 2)):
        marks = np.zeros(len(flat), np.int64)
        marks[last] = mark
        written[np.arange(len(flat)) + before[group]] = v.named[marks, flat]
    stops = np.cumsum(n_a + n_b)
    digests = [sha256("".join(written[stop - n:stop])[:-1].encode()).hexdigest() if n else ""
               for stop, n in zip(stops.tolist(), (n_a + n_b).tolist())]

    of, id_a, id_b, n = linked_ids(text, group_a, flat_a, group_b, flat_b)
    offsets = np.searchsorted(of, np.arange(len(texts) + 1))
    links = pa.StructArray.from_arrays([pa.array(id_a, pa.int32()), pa.array(id_b, pa.int32()), pa.array(n, pa.int64())],
                                       fields=list(_ALIGNED.field("links").type.value_type))
    n_links = np.bincount(text, sizes_a * sizes_b, len(texts)).astype(np.int64)
    return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": digests,
            "links": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), links)}


@lru_cache(maxsize=1)
def _encoder(specification: str, model: bytes) -> PairEncoder:
    return PairEncoder(Vocabulary.byte_level(specification), Vocabulary.pieces(model))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows whose texts are merged together."""
    reached = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(batch):
        before = reached[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(reached, before + MERGED, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def aligned_tokens(documents: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups_sha256, links) for every document.

    A is the byte-level vocabulary of a ``tokenizers`` file, B a ``sentencepiece``
    model; both encode the text after a space. ``links`` counts, for each linked pair of
    ids, the pairs of tokens that share a group; ``groups_sha256`` is over the groups'
    ids, written ``a1,a2|b1;a3|b2``. A text that is null, empty or not spelled exactly by
    either side has no tokens. The files are read here and sent along with the tasks.
    """
    context = documents.sparkSession.sparkContext
    with open(byte_level_file, encoding="utf-8") as file, open(pieces_file, "rb") as model:
        files = context.broadcast((file.read(), model.read()))

    def run(batches):
        encoder = _encoder(*files.value)
        for batch in batches:
            for part in _parts(batch):
                columns = align([t or "" for t in part.column("text").to_pylist()], encoder)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(columns[f.name], f.type) if f.name != "links" else
                                                          columns["links"] for f in list(_ALIGNED)[1:])], schema=_ALIGNED)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _ALIGNED_DDL)


def token_links(documents: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every document.

    The columns of :func:`aligned_tokens`, and what the whole corpus says of the
    links: the count of a pair of ids is the number of documents that link them.
    ``n_best`` are the links whose count is the highest of their A id, ``count_sum`` is
    the sum of all links' counts. Documents that repeat a ``doc_id`` keep their own rows.
    """
    aligned = stored(aligned_tokens(documents, byte_level_file, pieces_file)
                     .withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    counts = stored(links.groupBy("a", "b").agg(F.count("*").alias("count")), "linked-pairs")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    judged = stored(counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")),
                    "judged-pairs")
    judged = F.broadcast(judged) if judged.count() <= BROADCAST_PAIRS else judged
    sums = (links.join(judged, ["a", "b"]).groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("n") * F.col("count")).alias("count_sum")))
    return aligned.drop("links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
