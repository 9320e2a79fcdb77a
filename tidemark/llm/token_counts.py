"""Count tokens of whole texts, very long ones included.

A long text is encoded in overlapping chunks with character offsets. Two
neighbouring chunks are spliced in their overlap where both begin a new word (a
run of letters or of signs, say): tokens do not join across words, and words are
found from left to right, so both encodings are final there. Chinese and Japanese
texts hence need no white space. Where the overlap has no such place, it is widened.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Texts of more characters are encoded in chunks of this size.
CHUNK = 1 << 16
#: Characters that neighbouring chunks share at first.
OVERLAP = 256
#: A Python worker remembers the token counts of words of so many characters together.
KNOWN_CHARACTERS = 16_000_000
#: New words are encoded together, so many at a time.
WORDS_A_CALL = 256

#: Texts that are counted together.
TEXTS_A_CALL = 1000

Encode = Callable[[str], np.ndarray]


def _words(text: str) -> list[str]:
    for space in "\t\n\v\f\r":
        text = text.replace(space, " ")
    return text.split(" ")


def _stable(tokens: np.ndarray) -> np.ndarray:
    """Where words begin that no earlier token reaches into."""
    new = np.diff(tokens[:, 2], prepend=-1) != 0
    reached = np.maximum.accumulate(np.append(0, tokens[:, 1]))[:-1]
    return np.unique(tokens[new & (tokens[:, 0] >= reached), 0])


def count_spliced(text: str, encode: Encode, chunk: int = CHUNK, overlap: int = OVERLAP, edge: int = 0) -> int:
    """Number of tokens of ``text``, never encoding much more than ``chunk`` characters at once.

    ``encode`` gives (start, end, word) of a text's tokens. Only a single word,
    or white space alone, can make a piece longer. Within ``edge`` characters of
    its end a piece may be split otherwise than the whole text.
    """
    def tokens(begin: int, end: int) -> np.ndarray:
        return encode(text[begin:end]) + np.array([begin, begin, 0])

    total, cut, end = 0, 0, min(chunk, len(text))
    left = tokens(cut, end)
    while end < len(text):
        until = min(len(text), end + chunk)
        stable = _stable(left)
        stable = stable[stable < end - edge]
        shared, common = overlap, stable[:0]
        while len(stable) > 1 and not len(common):
            begin = int(stable[max(0, np.searchsorted(stable[:-1], end - shared, "right") - 1)])
            right = tokens(begin, until)
            common = np.intersect1d(stable[stable > begin], _stable(right))
            if begin == stable[0]:
                break
            shared *= 2
        if len(common):
            at = int(common[-1])
            total += int((left[:, 0] < at).sum())
            left, cut, end = right[right[:, 0] >= at], at, until
        else:  # one word since the last cut: take a piece four times as long
            end = min(len(text), cut + 4 * (end - cut))
            left = tokens(cut, end)
    return total + len(left)


class TokenCounter:
    """Counts tokens with a tokenizer that never joins characters across white space."""

    def __init__(self, specification: str):
        self.tokenizer = Tokenizer.from_str(specification)
        self.known: dict[str, int] = {}
        self.n_characters = 0
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.edge = max((len(token.content) for token in special), default=0)  # one may be cut off there

    def tokens(self, text: str) -> np.ndarray:
        """(start, end, word) of each token."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        spans = np.array(encoding.offsets, np.int64).reshape(-1, 2)
        return np.column_stack([spans, np.array(encoding.word_ids, np.int64)])

    def _learn(self, words: list[str]) -> None:
        groups = [words[k:k + WORDS_A_CALL] for k in range(0, len(words), WORDS_A_CALL)]
        joined = self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, joined):
            begins = np.cumsum([0] + [len(w) + 1 for w in group])
            starts = np.array(encoding.offsets, np.int64).reshape(-1, 2)[:, 0]
            counts = np.bincount(np.searchsorted(begins, starts, "right") - 1, minlength=len(group))
            self.known.update(zip(group, counts.tolist()))

    def count(self, text: str) -> int:
        """Number of tokens of a text, the same as encoding it whole."""
        return self.count_all([text])[0]

    def count_all(self, texts: list[str]) -> list[int]:
        """:meth:`count` of each text; new words of all of them are encoded together."""
        words = [[] if len(t) > CHUNK else _words(t) for t in texts]
        if new := set().union(*words) - self.known.keys():
            if self.n_characters > KNOWN_CHARACTERS:
                self.known.clear()
                self.n_characters = 0
                new = set().union(*words)
            self.n_characters += sum(map(len, new))
            self._learn(list(new))
        return [count_spliced(t, self.tokens, edge=self.edge) if len(t) > CHUNK else sum(map(self.known.__getitem__, w))
                for t, w in zip(texts, words)]


@lru_cache(maxsize=1)
def _counter(specification: str) -> TokenCounter:
    return TokenCounter(specification)


def token_counts(documents: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every document.

    Tokens are those of the ``tokenizers`` file for the whole text, without
    special tokens added; special strings within a text count as the library
    reads them. The tokenizer must drop white space and end words there. A null
    text counts as empty. The file is read here and sent along with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        specification = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        counter = _counter(specification.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for k in range(0, len(texts), TEXTS_A_CALL):
                some = [t or "" for t in texts[k:k + TEXTS_A_CALL]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[k:k + TEXTS_A_CALL], pa.array([len(t.encode()) for t in some], pa.int64()),
                     pa.array(counter.count_all(some), pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    counted = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
