r"""Turn conversations into token ids with a mask of what a model learns to say.

The template is ``<turn>role<says>text</turn>``. Roles and texts are encoded on
their own and spliced between reserved ids, which no text can produce. The same
strings inside a text are escaped, so that the text form is unambiguous too: a
control string gets a backslash, and backslashes right before one or at the end
of a text are doubled.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Control strings; their ids follow those of the vocabulary in this order.
TURN, SAYS, END = CONTROLS = ("<turn>", "<says>", "</turn>")
#: How the vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters that are encoded at a time; the splitting of much longer runs of white space fails.
SLICE = 100_000

_GUARDED = re.compile(rf"(?<!\\)(\\*+)({'|'.join(CONTROLS)}|\Z)")
_DDL = "conv_id long, turn long, role string, text string, ids array<int>, learned array<boolean>"
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escape(text: str) -> str:
    return _GUARDED.sub(lambda m: 2 * m[1] + ("\\" + m[2] if m[2] else ""), text)


def unescape(text: str) -> str:
    return _GUARDED.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


class ChatCodec:
    """Encodes turns with the byte pairs of a ``.tiktoken`` file and reads them back."""

    def __init__(self, ranks: bytes):
        pairs = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=pairs, special_tokens={})
        self.turn, self.says, self.end = range(len(pairs), len(pairs) + len(CONTROLS))

    def ids(self, text: str) -> list[int]:
        """Ids that spell ``text``."""
        slices = (text[k:k + SLICE] for k in range(0, len(text), SLICE))
        return list(chain.from_iterable(map(self.encoding.encode_ordinary, slices)))

    def encode(self, role: str, text: str, learned: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a turn, and which of them are learned: the text's, if ``learned``."""
        parts = [[self.turn], self.ids(escape(role)), [self.says], self.ids(escape(text)), [self.end]]
        bounds = np.cumsum([0] + [len(p) for p in parts])
        change = np.zeros(bounds[-1] + 1, np.int8)
        np.add.at(change, bounds[3:5], [learned, -int(learned)])
        return np.concatenate([np.array(p, np.int32) for p in parts]), np.cumsum(change[:-1]) > 0

    def text(self, ids: np.ndarray) -> str:
        """Escaped text of ids between two control ids."""
        return self.encoding.decode_bytes(ids.tolist()).decode()

    def decode(self, ids: np.ndarray) -> tuple[str, str]:
        """Escaped role and text of a turn."""
        says = int(np.flatnonzero(ids == self.says)[0])
        return self.text(ids[1:says]), self.text(ids[says + 1:-1])


@lru_cache(maxsize=1)
def _codec(ranks: bytes) -> ChatCodec:
    return ChatCodec(ranks)


def _ranks(df: DataFrame, ranks_file: str):
    with open(ranks_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def format_turns(conversations: DataFrame, ranks_file: str, learned_roles: tuple[str, ...] = ("assistant",)
                 ) -> DataFrame:
    """(conv_id, turn, first_token, ids, learned) for every row of ``conversations``.

    A conversation's ids are those of its rows in order of ``first_token``, the
    number of tokens before a row. Rows go by ``turn`` (null first), then role
    and text. Null roles and texts count as empty. ``learned`` marks the ids
    that count for the loss: the texts of ``learned_roles``. A conversation stays
    spread over rows, so its length is not bounded by a task's memory.
    """
    ranks = _ranks(conversations, ranks_file)

    def run(batches):
        codec = _codec(ranks.value)
        for batch in batches:
            roles, texts = (batch.column(c).fill_null("") for c in ("role", "text"))
            turns = [codec.encode(r, t, r in learned_roles) for r, t in zip(roles.to_pylist(), texts.to_pylist())]
            ids, learned = zip(*turns) if turns else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), roles, texts, pa.array(ids, pa.list_(pa.int32())),
                 pa.array(learned, pa.list_(pa.bool_()))], names=["conv_id", "turn", "role", "text", "ids", "learned"])

    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                "role", "text").mapInArrow(run, _DDL)
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("conv_id", "turn", F.coalesce(F.sum(F.size("ids")).over(before), F.lit(0)).alias("first_token"),
                       "ids", "learned")


def _runs(ids: np.ndarray, learned: np.ndarray) -> Iterator[np.ndarray]:
    edges = np.flatnonzero(np.diff(learned.astype(np.int8), prepend=0, append=0))
    return (ids[a:b] for a, b in edges.reshape(-1, 2))


def conversation_digests(formatted: DataFrame, ranks_file: str) -> DataFrame:
    """Read :func:`format_turns` back and describe each conversation.

    ``turns_sha256`` is over role, line feed, text, line feed of every turn,
    ``loss_sha256`` and ``loss_chars`` over all learned text, both unescaped;
    ``formatted_chars`` is the length of the text form. Rows stream through in
    order; only digests are kept of a conversation.
    """
    ranks = _ranks(formatted, ranks_file)

    def rows(batches):
        for batch in batches:
            ids, learned = batch.column("ids"), batch.column("learned")
            for k, conv_id in enumerate(batch.column("conv_id").to_pylist()):
                yield conv_id, ids[k].values.to_numpy(), learned[k].values.to_numpy(zero_copy_only=False)

    def run(batches):
        codec = _codec(ranks.value)
        for conv_id, turns in groupby(rows(batches), lambda row: row[0]):
            everything, loss = sha256(), sha256()
            n_turns = loss_chars = chars = 0
            for _, ids, learned in turns:
                role, text = codec.decode(ids)
                everything.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                for part in _runs(ids, learned):
                    said = unescape(codec.text(part))
                    loss.update(said.encode())
                    loss_chars += len(said)
                n_turns += 1
                chars += len(role) + len(text) + sum(map(len, CONTROLS))
            yield pa.RecordBatch.from_pylist([dict(zip(_DIGESTS.names, (
                conv_id, n_turns, everything.hexdigest(), loss_chars, loss.hexdigest(), chars)))], _DIGESTS)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "first_token")
    return ordered.select("conv_id", "ids", "learned").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
