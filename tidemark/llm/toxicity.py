"""Score texts for toxicity with a factorization machine over hashed terms.

A text is the set of its terms: each word, and the first letters of each word,
as 64-bit hashes. Besides a weight, every term has a short vector; the products
of the vectors let two terms count together more or less than apart, such as an
insult next to the name of a group.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.word_hashes import word_hashes

#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 20_000
#: Training documents that hold a term at least, for the term to count.
TERM_DOCUMENTS = 3
#: Likelihood ratio by which a term's share of toxic documents differs from all, for it to be fitted first
#: (chance passes 10.8 once in a thousand terms).
TELLING = 10.8
#: Error up to which a text teaches the other terms nothing.
SETTLED = 0.1
#: Start of their squared slopes: a text has hundreds of them, which all move at once.
GENTLE = (1.0, 1e-2)
#: Bytes of a word's beginning that are a term of their own.
STEM = 4
#: Length of the vectors, steps of the fit, rows of a step, step size.
FACTORS, STEPS, BATCH, RATE = 4, 4_000, 128, 0.5
#: Pull of the weights, and of the vectors, towards zero in each step.
SPARSE, SMALL = 1e-5, 1e-3
#: Length of a vector up to which a term without weight is left out.
NEGLIGIBLE = 1e-3

#: Words are letters, digits and all characters beyond ASCII.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) pairs, sorted and distinct; only of ``known`` (sorted) terms if given."""
    rows, terms = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for most in (None, STEM):
        for first, words, before in word_hashes(texts, SEPARATORS, most):
            owners = np.repeat(np.arange(first, first + len(before) - 1), np.diff(before))
            if known is not None:
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                hit = known[at] == words
                owners, words = owners[hit], words[hit]
            rows.append(owners)
            terms.append(words)
    rows, terms = np.concatenate(rows), np.concatenate(terms)
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])
    return rows[new], terms[new]


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


class FactorizationMachine:
    """Terms (sorted hashes) with weights and vectors, and a bias."""

    def __init__(self, terms: np.ndarray):
        self.terms, self.bias = terms, 0.0
        self.weights = np.zeros(len(terms))
        self.vectors = np.random.default_rng(5).normal(0, 0.01, (len(terms), FACTORS))

    def _scores(self, rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        vectors = self.vectors[at]
        sums = np.stack([np.bincount(rows, vectors[:, f], n) for f in range(FACTORS)], 1)
        alone = np.bincount(rows, (vectors ** 2).sum(1), n)
        logits = self.bias + np.bincount(rows, self.weights[at], n) + ((sums ** 2).sum(1) - alone) / 2
        return _chance(logits)

    def fit(self, rows: np.ndarray, at: np.ndarray, labels: np.ndarray, settled: float,
            start: tuple[float, float]) -> None:
        """AdaGrad on the log loss; ``rows`` ascend, ``at`` are positions in ``terms``.

        Texts whose score is off by ``settled`` or less change nothing. The larger
        ``start``, for weights and vectors, the smaller are the first steps.
        """
        size = len(self.terms)
        seen_w, seen_v, seen_b = np.full(size, start[0]), np.full((size, FACTORS), start[1]), start[0]
        begins = np.searchsorted(rows, np.arange(0, len(labels) + BATCH, BATCH))
        random, place = np.random.default_rng(7), np.zeros(size, np.int64)
        for _ in range(-(-STEPS // max(1, len(begins) - 1))):
            for b in random.permutation(len(begins) - 1):
                own, part = at[begins[b]:begins[b + 1]], rows[begins[b]:begins[b + 1]] - b * BATCH
                truth = labels[b * BATCH:(b + 1) * BATCH]
                place[own] = 1
                used = np.flatnonzero(place)
                place[used] = np.arange(len(used))
                holds = np.zeros((len(truth), len(used)), np.float32)  # which text has which term
                holds[part, place[own]] = 1
                place[used] = 0
                vectors = self.vectors[used]
                sums = holds @ np.column_stack([vectors, self.weights[used] - (vectors ** 2).sum(1) / 2]).astype(np.float32)
                sums, alone = sums[:, :FACTORS].astype(float), sums[:, FACTORS]
                error = (_chance(self.bias + alone + (sums ** 2).sum(1) / 2) - truth) / len(truth)
                error[np.abs(error) * len(truth) <= settled] = 0
                if not error.any():
                    continue
                slopes = (np.column_stack([error, error[:, None] * sums]).astype(np.float32).T @ holds).T.astype(float)
                slope = slopes[:, 0]
                turn = slopes[:, 1:] - slope[:, None] * vectors + SMALL * vectors
                seen_w[used] += slope ** 2
                seen_v[used] += turn ** 2
                seen_b += error.sum() ** 2
                step = RATE / np.sqrt(seen_w[used])
                moved = self.weights[used] - step * slope
                self.weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - step * SPARSE, 0)
                self.vectors[used] -= RATE / 10 * turn / np.sqrt(seen_v[used])
                self.bias -= RATE * error.sum() / np.sqrt(seen_b)

    def extended(self, terms: np.ndarray) -> FactorizationMachine:
        """The same model over more ``terms``, all of its own included."""
        large, own = FactorizationMachine(terms), np.searchsorted(terms, self.terms)
        large.bias, large.weights[own], large.vectors[own] = self.bias, self.weights, self.vectors
        return large

    def pruned(self) -> FactorizationMachine:
        """Without the terms whose weight is zero and whose vector is next to zero."""
        keep = (self.weights != 0) | ((self.vectors ** 2).sum(1) > NEGLIGIBLE ** 2)
        small = FactorizationMachine(self.terms[keep])
        small.bias, small.weights, small.vectors = self.bias, self.weights[keep], self.vectors[keep]
        return small

    def scores(self, texts: pa.Array) -> np.ndarray:
        if not len(self.terms):
            return np.full(len(texts), 1 / (1 + np.exp(-self.bias)))
        rows, terms = _terms(texts, self.terms)
        return self._scores(rows, np.searchsorted(self.terms, terms), len(texts))


def _telling(toxic: np.ndarray, counts: np.ndarray, share: float) -> np.ndarray:
    """Terms in ``counts`` documents, ``toxic`` of them toxic, that tell about toxicity."""
    with np.errstate(divide="ignore", invalid="ignore"):
        clean = counts - toxic
        ratio = 2 * (np.where(toxic > 0, toxic * np.log(toxic / (counts * share)), 0)
                     + np.where(clean > 0, clean * np.log(clean / (counts * (1 - share))), 0))
    return (counts >= TERM_DOCUMENTS) & (ratio >= TELLING)


def fit_texts(texts: pa.Array, labels: np.ndarray) -> FactorizationMachine:
    rows, terms = _terms(texts)
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 1e-3
    known, at, counts = np.unique(terms, return_inverse=True, return_counts=True)
    model = FactorizationMachine(known[:0])
    model.bias = float(np.log(share / (1 - share)))
    # Terms that tell alone come first, so that the others only learn what those leave open.
    telling = _telling(np.bincount(at, labels[rows], len(known)), counts, share)
    for chosen, settled, start in ((telling, 0.0, (1e-6, 1e-6)), (counts >= TERM_DOCUMENTS, SETTLED, GENTLE)):
        keep = chosen[at]
        model = model.extended(known[chosen])
        model.fit(rows[keep], (np.cumsum(chosen) - 1)[at[keep]], labels.astype(float), settled, start)
    return model.pruned()


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit on labelled documents: all, or :data:`TRAINING_ROWS` of them drawn by hash.

    ``labels`` has doc_id and toxic (0 or 1); null labels are left out, and of
    repeated ones the larger counts. The fit is one task over that bounded
    sample. Without labels every text gets the same low score.
    """
    drawn = (labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max("toxic").cast("long").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))

    def fit(batches):
        batches = [b for b in batches if b.num_rows]
        if batches:
            table = pa.Table.from_batches(batches).sort_by("draw")
            model = fit_texts(pa.concat_arrays(table["text"].chunks), table["toxic"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    sample = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(drawn), "doc_id")
    fitted = (sample.select("text", "toxic", F.xxhash64(F.lit(1), "doc_id").alias("draw")).repartition(1)
              .mapInArrow(fit, "model binary").first())
    return pickle.loads(fitted["model"]) if fitted else fit_texts(pa.array([], pa.string()), np.empty(0))


def toxicity_scores(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, score) for every document, from 0 to 1; null counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text")))], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double")
