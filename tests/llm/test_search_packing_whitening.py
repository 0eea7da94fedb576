"""Ranked search, packing and whitening against plain versions of the same rules, on small rows that include odd ones."""

import math
import os
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from montelake.llm import lexical_search, packing, queries, whitening

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, query string, bin long, score int"


def documents(spark, texts):
    """texts: pairs of id and text; the other columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "q", 1, 2) for i, t in texts], DOCUMENTS)


@pytest.fixture(scope="module")
def odd_texts():
    """Invented texts: frequent and rare words, copies, ties, nulls, empties, a very long one, repeated rows."""
    rng = random.Random(3)
    draw = lambda n: " ".join(rng.choice(["the", "The", f"w{int(rng.paretovariate(0.6)) % 500}", "é日"]) for _ in range(n))
    texts = [(i, draw(rng.randrange(1, 200))) for i in range(300)]
    texts += [(i, texts[5][1]) for i in range(400, 430)] + [(430, None), (431, ""), (432, "... \n"), (433, draw(60_000))]
    return texts + [(434, "only once"), (434, "only once"), (None, "only once w7"), (435, " " * 3000 + "x" * 3000), (436, "a<|endoftext|>b")]


def ranked(texts, items, k):
    """All scores in plain Python."""
    terms = [(i, Counter(t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or ""))) for i, text in texts]
    terms = [(i, t, t.total()) for i, t in terms if t]
    total, length = len(terms), sum(n for _, _, n in terms)
    held = Counter(t for _, found, _ in terms for t in found)
    out = []
    for item, text in items:
        wanted = Counter(t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or ""))
        weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) for t in wanted}
        scores = []
        for i, found, n in terms:
            m = 100 - 75 + 75 * n * total // length
            score = sum(c * weight[t] * (1000000000 * found[t] // (1000 * found[t] + 8 * m)) for t, c in wanted.items() if t in found)
            if score and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("entries, read, terms", [(1 << 21, 128, 500_000), (700, 2, 30)])
def test_search_ranks_like_a_full_scan(spark, odd_texts, monkeypatch, entries, read, terms):
    monkeypatch.setattr(lexical_search, "INDEX_ENTRIES", entries)
    monkeypatch.setattr(lexical_search, "FIRST_READ", read)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", terms)
    items = [(1, odd_texts[5][1]), (2, "THE the w1 w2 w3"), (3, None), (4, "absent words"), (5, "only w7"), (6, "é日 w400"), (7, odd_texts[9][1])]
    found = lexical_search.search_documents(documents(spark, odd_texts),
                                            spark.createDataFrame([*items, items[1]], "item_id long, text string"), k=10)
    assert sorted(map(tuple, found.collect()), key=str) == ranked(odd_texts, items, 10)


def test_search_of_empty_tables(spark):
    none, one = documents(spark, []), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search_documents(none, one).collect() == []
    assert lexical_search.search_documents(documents(spark, [(1, "a")]), one.limit(0)).collect() == []


def check_packed(rows, texts, path, capacity):
    library = Tokenizer.from_file(path)
    wanted = Counter()
    for i, text in texts:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        first = (len(ids) - 1) % capacity + 1
        starts = [0, *range(first, len(ids), capacity)]
        wanted.update((i, p, s, e - s, np.array(ids[s:e], "<u4").tobytes()) for p, (s, e) in enumerate(zip(starts, [*starts[1:], len(ids)])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.token_ids)) for r in rows) == wanted
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences), sum(r.length for r in rows)


@pytest.mark.parametrize("block", [1 << 22, 500])
def test_packing_keeps_all_tokens_and_fills_sequences(spark, odd_texts, monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", block)
    monkeypatch.setattr(packing, "BLOCK_RESTS", 40)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(documents(spark, odd_texts).repartition(7), path, capacity=256).collect()
    count, tokens = check_packed(rows, odd_texts, path, 256)
    assert count <= 1.03 * tokens / 256 + 1


def test_items_that_never_fit_together_end_the_rounds(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_RESTS", 10)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [(i, " a" * 60) for i in range(50)]
    count, _ = check_packed(packing.pack_documents(documents(spark, texts), path, capacity=100).collect(), texts, path, 100)
    assert count == 50
    assert packing.pack_documents(documents(spark, []), path).collect() == []


def test_best_fit_takes_the_fullest_bin_with_room():
    bins, places = packing.best_fit(np.array([3, 10, 6, 4, 5, 2]), 10)
    assert bins[1] != bins[2] and bins[2] == bins[3] and bins[4] == bins[0] == bins[5]
    assert sorted(places[[4, 0, 5]]) == [0, 5, 8]


@pytest.mark.parametrize("values", [
    np.arange(1, 41.0), np.repeat([1.0, 2, 3, 4], 10), np.r_[1 + np.arange(20) * 1e-9, np.linspace(5, 9, 20)],
    np.r_[np.full(20, 7.0), np.logspace(-8, 0, 20)], np.zeros(40),
])
def test_eigenvectors_are_right_to_double_precision(values):
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(40, 40)))[0].astype(np.longdouble)
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.eigenvectors(matrix)
    scale = max(values.max(), 1)
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-15 * scale * 40)
    assert np.abs(axes.T @ axes - np.eye(40)).max() < 1e-14
    assert np.abs(matrix @ axes - axes * found).max() < 1e-14 * scale


def test_whitening_of_odd_vectors(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(i, vectors[0]) for i in range(300, 350)] + [(7, vectors[7])]
    bad = [(400, None), (401, []), (402, [1.0, None, 1, 1, 1, 1]), (403, [float("nan")] * 6), (404, [float("inf")] * 6), (405, [1.0])]
    table = spark.createDataFrame([(i, v and [x if x is None else float(x) for x in v], "x", 0.0) for i, v in rows + bad],
                                  "vec_id long, embedding array<float>, vector string, whitened double")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitening_query(spark, str(tmp_path)).collect()
    assert Counter(r.vec_id for r in found) == {i: 6 * n for i, n in Counter(i for i, _ in rows).items()}

    steps = {i: [math.floor(float(np.float32(c)) * 64) + 1_000_000 for c in v] for i, v in rows}
    fit = np.array(sorted({tuple(v) for v in steps.values()}), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    away = (fit * n - sums)
    covariance = np.array([[float(Fraction(int(away[:, i] @ away[:, j]), n ** 3)) for j in range(6)] for i in range(6)])
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    signs = {}
    for r in found:
        own = np.array(steps[r.vec_id], dtype=object) * n - sums
        wanted = float((own / n).astype(float) @ axes[:, r.component - 1]) / math.sqrt(values[r.component - 1])
        assert r.n == n and r.deviation == sum(int(a) ** 2 for a in own) and r.identity_error < 1e-10
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
        assert math.isclose(abs(r.whitened), abs(wanted), rel_tol=1e-9, abs_tol=1e-9)
        if abs(wanted) > 1e-6:
            assert signs.setdefault(r.component, r.whitened * wanted > 0) == (r.whitened * wanted > 0)


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0], [3.0, 2.0]], [None]])
def test_whitening_leaves_out_components_without_variance(spark, tmp_path, vectors):
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitening_query(spark, str(tmp_path)).collect()
    assert len(found) == (2 if len(vectors) == 2 else 0)
    assert all(math.isclose(abs(r.whitened), 1) and r.component == 1 for r in found)


def test_packing_query_digests(spark, sf0001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    library, rows = Tokenizer.from_file(path), queries.packing_query(spark, sf0001).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        ids = [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 0][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
