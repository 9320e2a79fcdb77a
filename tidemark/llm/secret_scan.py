"""Find passwords, keys and tokens in texts.

Known forms are found by pattern. Other strings next to a sensitive word are
judged by novelty. A zstandard dictionary trained on identifiers primes the
compressor, which packs the text around a string with it and without it: the bytes
that it adds are its own. Names and prose repeat what is around them and what
identifiers are made of; random secrets do not compress.
"""

from __future__ import annotations

import importlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, batched
from math import log2
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in the order in which they are listed, with their patterns.
PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
#: Least length of the value that an assignment gives.
ASSIGNED = 6

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Least length of a string that is judged by novelty.
JUDGED = 16
SENSITIVE = re.compile(r"key|auth|bearer|credential|private|passphrase|pwd|signature|cookie|session|secret|token|"
                       r"password", re.IGNORECASE | re.ASCII)
#: Characters before a candidate in which a sensitive word counts.
NEAR = 40
#: Characters on each side that are packed along with a string.
AROUND = 750
#: Bytes that a string adds, against those that a random one of its alphabet takes by theory: least share
#: of a reported one. Short strings cost more than theory says, as the compressor expects usual letters.
NOVELTY, LONG_NOVELTY = 1.04, 0.95
#: Length from which the second share counts.
LONG = 64
#: Alphabets of keys; a string is compared with random ones of the first that has all its characters.
ALPHABETS = tuple(map(frozenset, (
    digits, digits + "abcdef", digits + "ABCDEF", digits + ascii_lowercase, digits + ascii_uppercase,
    digits + ascii_letters, digits + ascii_letters + "+/", digits + ascii_letters + "+/_-")))
#: Dates, times and numbers in groups.
GROUPED_DIGITS = re.compile(r"[0-9]+(?:[/_+-]+[0-9]+)+", re.ASCII)

#: Modules whose names teach the compressor what identifiers look like.
NAMING_MODULES = (
    "argparse ast asyncio base64 calendar codecs collections configparser contextlib csv ctypes datetime decimal "
    "email.message ftplib hashlib hmac html.parser http.client http.cookiejar http.server imaplib inspect io ipaddress "
    "json locale logging.handlers mailbox multiprocessing os pathlib pickle platform queue random secrets selectors "
    "shutil signal smtplib socket socketserver sqlite3 ssl statistics string subprocess tarfile tempfile threading time "
    "tokenize traceback types unittest.mock urllib.request uuid warnings xml.dom.minidom xmlrpc.client zipfile").split()
#: Words of settings and accounts.
SETTINGS = (
    "access refresh client secret id api key private public session authorization bearer credentials user name password "
    "passphrase signature certificate configuration environment production development content type https www com "
    "token cookie header request response example placeholder changeme your here default value file path url").split()
#: Bytes of the trained dictionary.
DICTIONARY = 1 << 15


def identifiers() -> list[str]:
    """Names as code and settings write them: those of known modules, and their words joined anew."""
    names = set()
    for module in map(importlib.import_module, NAMING_MODULES):
        for name, value in vars(module).items():
            names |= {name, *(vars(value) if isinstance(value, type) else ())}
    names = sorted(name.strip("_") for name in names if len(name) > 3)
    words = [w.lower() for n in names for w in re.findall(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+", n) if len(w) > 1] + SETTINGS * 20
    draw, joined = Random(0), []
    for _ in names:
        some, mark = draw.sample(words, draw.randint(2, 5)), draw.choice(("_", "-", ""))
        written = mark.join(some) if mark else some[0] + "".join(map(str.title, some[1:]))
        joined += [written, written.upper()] if mark == "_" else [written]
    mixed = names + joined
    draw.shuffle(mixed)
    return mixed


def trained_dictionary() -> bytes:
    """A zstandard dictionary of identifiers. Train it once and send it to all tasks, so that they agree."""
    samples = [" ".join(some).encode() for some in batched(identifiers(), 3)]
    return zstandard.train_dictionary(DICTIONARY, samples, level=3).as_bytes()


_COLUMNS = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))])
_DDL = "doc_id long, spans array<struct<kind:string,start:long,end:long>>"


class Novelty:
    """Tells random strings from names and prose."""

    def __init__(self, dictionary: bytes):
        self.compressor = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=False, write_dict_id=False)

    def added_bytes(self, string: str, before: str, after: str) -> int:
        """Compressed bytes that ``string`` adds to the text around it."""
        with_it, without = (self.compressor.compress(t.encode()) for t in (before + string + after, before + after))
        return len(with_it) - len(without)

    def __call__(self, string: str, before: str, after: str) -> bool:
        used = set(string.rstrip("="))
        if not used or GROUPED_DIGITS.fullmatch(string):
            return False
        letters = next(a for a in ALPHABETS if used <= a)
        share = 8 * self.added_bytes(string, before, after) / (len(string) * log2(len(letters)))
        return share >= (NOVELTY if len(string) < LONG else LONG_NOVELTY)


@lru_cache(maxsize=1)
def _novelty(dictionary: bytes) -> Novelty:
    return Novelty(dictionary)


def _around(text: str, start: int, end: int) -> tuple[str, str]:
    """The text on either side of a string, with the string itself blanked wherever it stands again."""
    string, reach = text[start:end].rstrip("="), AROUND + end - start  # so far that no copy is cut at the edge
    before, after = (part.replace(string, " " * len(string)) if string else part
                     for part in (text[max(0, start - reach):start], text[end:end + reach]))
    return before[-AROUND:], after[:AROUND]


def _candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """(name, start, end) of strings to judge; ``name`` is where the name before an equals sign begins, or ``start``.

    Equals signs at the end are padding, others part names from values.
    """
    for m in CANDIDATE.finditer(text):
        name, end = m.start(), m.start() + len(m[0].rstrip("="))
        if (sign := text.find("=", name, end)) < 0:
            yield name, name, m.end()
        while sign >= 0:
            start = sign + 1
            sign = text.find("=", start, end)
            stop = m.end() if sign < 0 else sign
            if stop - start >= JUDGED:
                yield name, start, stop
            name = start


def find_secrets(text: str, is_novel: Callable[[str, str, str], bool]) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, by start, then in the order of the kinds; "novel" is last."""
    spans = [(m.start(), k, kind, m.end()) for k, (kind, pattern) in enumerate(PATTERNS.items())
             for m in pattern.finditer(text) if kind != "assign" or len(m[2]) >= ASSIGNED]
    spans.sort()
    starts, reach = [s[0] for s in spans], [0, *accumulate((s[3] for s in spans), max)]
    for name, start, end in _candidates(text):
        if (reach[bisect_left(starts, end)] <= start and SENSITIVE.search(text, max(0, min(name, start - NEAR)), start)
                and is_novel(text[start:end], *_around(text, start, end))):
            spans.append((start, len(PATTERNS), "novel", end))
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def secret_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, spans) for every document; a null text has no spans.

    Spans are characters from ``start`` up to ``end``: an assignment of a value to
    a sensitive name, an access key id, a long hexadecimal number, or a "novel"
    string after a sensitive word or name. Spans of different patterns may overlap.
    """
    dictionary = documents.sparkSession.sparkContext.broadcast(trained_dictionary())

    def scan(batches):
        is_novel = _novelty(dictionary.value)
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t or "", is_novel)]
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _COLUMNS.types[1])], schema=_COLUMNS)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, _DDL)
