"""Top-k search, whitening and token alignment against brute-force versions."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.bidiagonal import bidiagonalise, right_singular_vectors, squared_singular_values
from tidemark.llm.exact_search import exact_top_k
from tidemark.llm.queries import linked_tokens, nearest_vectors, whitened_vectors
from tidemark.llm.token_alignment import PairEncoder, Vocabulary, common_ends, token_links
from tidemark.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, score string"  # "score" clashes with a column of the result
NAN, INF = float("nan"), float("inf")


def _vectors(n: int, dims: int = 6, seed: int = 3) -> list[tuple]:
    drawn = np.random.default_rng(seed).normal(size=(n, dims)).astype(np.float32).tolist()
    drawn[5:9] = [drawn[4]] * 4  # ties
    return [(k, v, "x") for k, v in enumerate(drawn)]


ODD_VECTORS = [(900, None, None), (901, [1.0, None] + [0.0] * 4, "x"), (902, [NAN] * 6, "x"), (903, [INF] + [0.0] * 5, "x"),
               (None, [0.5] * 6, "x")]


def _best(rows: list[tuple], step: int, k: int) -> set[tuple]:
    x = {i: np.floor(np.array(v, float) * 64).astype(int) for i, v, _ in rows}
    out = set()
    for q in (i for i in x if i % step == 0):
        ranked = sorted((-int(x[q] @ x[i]), i) for i in x if i != q)[:k]
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize(("n", "k"), [(90, 5), (12, 20), (9, 8)])
def test_top_k_equals_brute_force(spark, n, k):
    rows = _vectors(n)
    df = spark.createDataFrame(rows + rows[:3] + ODD_VECTORS, VECTORS)
    found = exact_top_k(df, F.col("vec_id") % 4 == 0, k)
    assert sorted(map(tuple, found.collect())) == sorted(_best(rows, 4, k))


def test_top_k_of_huge_components(spark):
    df = spark.createDataFrame([(0, [2.0 ** 28, 1.0], ""), (1, [2.0 ** 20, 1.0], ""), (2, [-(2.0 ** 20)], ""),
                                (3, [2.0 ** 60, 0.0], "")], VECTORS)
    found = {r["vec_id"]: r["score"] for r in exact_top_k(df, F.col("vec_id") == 0).collect()}
    assert found == {1: 2 ** 60 + 2 ** 12, 2: -(2 ** 60), 3: 2 ** 63 - 1}


def test_no_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert exact_top_k(empty, F.col("vec_id") == 0).count() == 0
    assert whiten(empty).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], VECTORS)).count() == 0


@pytest.mark.parametrize("case", ["random", "deficient", "equal values", "zeros"])
def test_singular_vectors(case):
    rng = np.random.default_rng(5)
    turned = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    r = {"random": rng.normal(size=(12, 12)), "deficient": np.vstack([rng.normal(size=(5, 12)), np.zeros((7, 12))]),
         "equal values": np.diag([4.0, 4, 4, 4 - 1e-10, 2] + [1] * 7) @ turned,
         "zeros": np.diag([3.0, 3, 3, 2, 2] + [0] * 7)}[case]
    diagonal, upper, v = bidiagonalise(r)
    squares = squared_singular_values(diagonal, upper)
    assert np.allclose(squares, np.linalg.svd(r, compute_uv=False) ** 2, atol=1e-12)
    z = v @ right_singular_vectors(diagonal, upper, squares, 5)
    assert np.allclose(z.T @ z, np.eye(5), atol=1e-11)
    assert np.allclose(r.T @ (r @ z), z * squares[:5], atol=1e-10)


def test_whitening_equals_eigenvectors(spark):
    rows = _vectors(80)
    found = whiten(spark.createDataFrame(rows + ODD_VECTORS[:4], VECTORS)).orderBy("vec_id", "component").collect()
    x = np.floor(np.array([v for _, v, _ in rows], float) * 256)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    expected = (x - fit.mean(axis=0)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    whitened = np.array([r["whitened"] for r in found]).reshape(80, 4)
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose([r["explained"] for r in found[:4]], values[:-5:-1] / values.sum())
    assert found[0]["identity_error"] < 1e-10 and found[0]["n"] == len(fit) == 76
    assert [r["deviation"] for r in found[::4]] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).astype(int).tolist()


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def sides(files) -> tuple[Vocabulary, Vocabulary]:
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        return Vocabulary.byte_level(a.read()), Vocabulary.pieces(b.read())


TEXTS = [None, "", "a", " ", "one two  three\n\n four ", "你好世界，这是一个测试。", "<|endoftext|> hi <s> </s>", "▁a ▁", "é ﬁ ü", "😀👍🏽 ok",
         " " * 700, "\n" * 300 + "=" * 301, "ab" * 3000, "x　y z", "word " * 5000, "١٢٣ हिन्दी ไทย", "one two  three\n\n four "]


def _groups(text: str | None, sides) -> list[tuple[list[int], list[int]]]:
    """Groups of a text that is encoded whole, token by token."""
    if not text:
        return []
    (a,), (b,) = (side.encode([text]) for side in sides)
    if any(side.spell(ids) != (" " + text).encode() for side, ids in zip(sides, (a, b))):
        return []
    groups, ends = [([], [])], [0, 0]
    queues = [list(a), list(b)]
    while any(queues):
        k = int(ends[1] < ends[0])
        token = queues[k].pop(0)
        groups[-1][k].append(token)
        ends[k] += len(sides[k].spelled[token])
        if ends[0] == ends[1] and any(queues):
            groups.append(([], []))
    return groups


def test_token_links_equal_brute_force(spark, files, sides):
    df = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)] + [(0, "one", 2)], "doc_id long, text string, n_a int")
    groups = [_groups(t, sides) for t in [*TEXTS, "one"]]
    links = [Counter((a, b) for g in text for a in g[0] for b in g[1]) for text in groups]
    held = Counter(pair for text in links for pair in text)
    highest = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    expected = []
    for doc_id, text, linked in zip([*range(len(TEXTS)), 0], groups, links):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in text)
        expected.append((doc_id, sum(len(g[0]) for g in text), sum(len(g[1]) for g in text), len(text), linked.total(),
                         sum(n for (a, b), n in linked.items() if held[a, b] == highest[a]),
                         sum(n * held[pair] for pair, n in linked.items()),
                         sha256(written.encode()).hexdigest() if text else ""))
    assert sorted(map(tuple, token_links(df, *files).collect())) == sorted(expected)


def test_long_texts_are_entered_at_common_ends():
    rng = np.random.default_rng(2)
    ends = [np.unique(np.append(rng.integers(1, 4000, 1500), 4000)) for _ in range(4)]
    whole = common_ends(ends[:2], ends[2:], lane=10_000)
    parted = common_ends(ends[:2], ends[2:], lane=7)
    assert all((a == b).all() for a, b in zip(whole, parted))
    assert len(whole[0]) == sum(len(np.intersect1d(a, b)) for a, b in zip(ends[:2], ends[2:]))


def test_remembered_parts_give_the_same_ids(sides, monkeypatch):
    texts = [t for t in TEXTS if t]
    expected = PairEncoder(*sides)(texts)
    monkeypatch.setattr("tidemark.llm.token_alignment.REMEMBERED", 0)
    encoder = PairEncoder(*sides)
    for _ in range(2):
        assert all((x == y).all() for side, other in zip(encoder(texts), expected) for x, y in zip(side, other))


def test_queries_over_the_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    found = [(r["vec_id"], r["embedding"], "") for r in vectors.collect()]
    assert set(map(tuple, nearest_vectors(spark, root).collect())) == _best(found, 20, 20)
    assert whitened_vectors(spark, root).count() == 4 * len(found)
    assert linked_tokens(spark, root).count() == spark.read.parquet(f"{root}/documents.parquet").count()
