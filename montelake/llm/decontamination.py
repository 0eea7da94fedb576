"""Search for benchmark items in training documents.

Windows as long as an item are compared with it by SimHash. The fingerprints of all items are
indexed by ``BLOCKS`` blocks of their bits: two fingerprints within ``RADIUS`` bits must have
a block with at most ``BLOCK_ERRORS`` differences, since more in each would exceed the radius.
Candidates are verified by the exact similarity of their weighted word shingles.
Only windows that share a shingle with an item are fingerprinted, as all others have
similarity zero.

Items are taken in blocks of ``block_items``, so the items that every task holds have a fixed
bound, whatever the size of the benchmark. Shingles weigh by the number of items of the whole
benchmark that have them: each block also has the counts of all shingles that several items
share, and all other shingles weigh the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from montelake.llm.common import Batches, map_batches
from montelake.llm.words import Words, mix, split_words

BITS, RADIUS, BLOCKS, BLOCK_ERRORS = 64, 20, 7, 2
_EDGES = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
_SHIFTS = np.arange(BITS, dtype=np.uint64)


def _shingles(words: Words, text: int, n_words: int) -> np.ndarray:
    """Shingle hashes of one text in order; a text shorter than a shingle is one shingle."""
    low, high = words.offsets[text], words.offsets[text + 1]
    if high - low < n_words:
        return words.whole_texts()[text:text + 1]
    first, hashes = words.sequences(n_words)
    return hashes[np.searchsorted(first, low):np.searchsorted(first, high)]


class ShingleWeights:
    """Weights by the number of items that have a shingle: ``shared`` has those of several items, sorted."""

    def __init__(self, n_items: int, shared: np.ndarray, counts: np.ndarray):
        self.rare, self.shared, self.weights = math.log(1 + n_items), shared, np.log1p(n_items / counts)

    def of(self, shingles: frozenset[int]) -> np.ndarray:
        hashes = np.fromiter(shingles, np.uint64, len(shingles))
        found = np.full(len(hashes), self.rare)
        if len(self.shared):
            at = np.minimum(np.searchsorted(self.shared, hashes), len(self.shared) - 1)
            found = np.where(self.shared[at] == hashes, self.weights[at], found)
        return found


class ItemIndex:
    """Shingles and blocked fingerprints of some benchmark items."""

    def __init__(self, items: list[tuple[int, str]], weights: ShingleWeights, n_words: int, similarity: float):
        self.weights, self.n_words, self.similarity = weights, n_words, similarity
        self.ids, self.lengths, self.sets = [], [], []
        places: list[tuple[int, int, int]] = []
        for item_id, text in items:
            for words in split_words(pa.array([text], pa.string()), lower=True):
                if not len(words.hashes):
                    continue
                shingles = _shingles(words, 0, n_words)
                places += [(int(h), len(self.ids), j) for j, h in enumerate(shingles)]
                self.ids.append(item_id)
                self.lengths.append(len(words.hashes))
                self.sets.append(frozenset(shingles.tolist()))
        self.short_lengths = sorted({n for n in self.lengths if n < n_words})
        places.sort()
        self.hashes = np.array([p[0] for p in places], np.uint64)
        self.places = np.array([p[1:] for p in places], np.int64).reshape(-1, 2)
        self.bitmap = np.zeros(1 << 22, bool)
        self.bitmap[self.hashes >> np.uint64(42)] = True
        self.fingerprints = np.array([self.fingerprint(s) for s in self.sets], np.uint64)
        self.blocks = [self._block(i) for i in range(BLOCKS)]

    def fingerprint(self, shingles: frozenset[int]) -> np.uint64:
        hashes = mix(np.fromiter(shingles, np.uint64, len(shingles)))
        bits = ((hashes[:, None] >> _SHIFTS) & np.uint64(1)).astype(float) * 2 - 1
        return ((self.weights.of(shingles) @ bits > 0).astype(np.uint64) << _SHIFTS).sum(dtype=np.uint64)

    def _block_value(self, fingerprint: int, block: int) -> int:
        return (fingerprint >> _EDGES[block]) & ((1 << (_EDGES[block + 1] - _EDGES[block])) - 1)

    def _block(self, block: int) -> dict[int, list[int]]:
        """Items by every block value within ``BLOCK_ERRORS`` of their own."""
        width, found = _EDGES[block + 1] - _EDGES[block], {}
        flips = [sum(1 << b for b in bits) for n in range(BLOCK_ERRORS + 1) for bits in combinations(range(width), n)]
        for item, fingerprint in enumerate(self.fingerprints.tolist()):
            for flip in flips:
                found.setdefault(self._block_value(fingerprint, block) ^ flip, []).append(item)
        return found

    def near(self, fingerprint: int) -> list[int]:
        """All items whose fingerprint lies within ``RADIUS`` bits."""
        some = {i for b, block in enumerate(self.blocks) for i in block.get(self._block_value(fingerprint, b), ())}
        return [i for i in some if (int(self.fingerprints[i]) ^ fingerprint).bit_count() <= RADIUS]

    def similar(self, a: frozenset[int], b: frozenset[int]) -> float:
        return float(self.weights.of(a & b).sum() / self.weights.of(a | b).sum())

    def windows(self, words: Words) -> Iterator[tuple[int, int, frozenset[int]]]:
        """First word, length and shingles of the item-sized windows that share a shingle with an item."""
        for n in [*self.short_lengths, self.n_words]:
            first, hashes = words.sequences(n)
            hit = np.nonzero(self.bitmap[hashes >> np.uint64(42)])[0]
            low, high = (np.searchsorted(self.hashes, hashes[hit], side) for side in ("left", "right"))
            seen = set()
            for at, lo, hi in zip(hit[low < high], low[low < high], high[low < high]):
                text = np.searchsorted(words.offsets, first[at], "right") - 1
                for item, place in self.places[lo:hi]:
                    length = self.lengths[item]
                    if min(length, self.n_words) != n:
                        continue
                    start = max(words.offsets[text], min(first[at] - place, words.offsets[text + 1] - length))
                    if (start, length) not in seen:
                        seen.add((start, length))
                        end = np.searchsorted(first, min(start + length, words.offsets[text + 1]) - n, "right")
                        yield int(start), length, frozenset(hashes[np.searchsorted(first, start):end].tolist())

    def search(self, texts: pa.Array) -> dict[tuple[int, int], tuple[float, int]]:
        """Best similarity and its first word by row and item."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for words in split_words(texts, lower=True):
            for start, length, shingles in self.windows(words):
                text = int(np.searchsorted(words.offsets, start, "right")) - 1
                for item in self.near(int(self.fingerprint(shingles))):
                    if (score := self.similar(shingles, self.sets[item])) >= self.similarity:
                        key, found = (words.first_row + text, item), (score, words.offsets[text] - start)
                        best[key] = max(best.get(key, found), found)
        return {key: (score, int(-place)) for key, (score, place) in best.items()}


def _list_shingles(n_words: int):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                for words in split_words(batch.column("text").slice(row, 1), lower=True):
                    if len(words.hashes):
                        shingles = np.unique(_shingles(words, 0, n_words))
                        yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64))], ["shingle"])
    return run


def _weights(items: DataFrame, n_words: int) -> ShingleWeights:
    shared = (map_batches(items.select("text"), _list_shingles(n_words), "shingle long")
              .groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").toArrow())
    shingles, counts = (shared.column(c).to_numpy() for c in ("shingle", "n"))
    order = np.argsort(shingles.view(np.uint64))
    n_items = items.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).count()
    return ShingleWeights(n_items, shingles.view(np.uint64)[order], counts[order])


def _blocks(benchmark: DataFrame, n_words: int, similarity: float, block_items: int) -> Iterator[ItemIndex]:
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    weights, rows = _weights(items, n_words), items.toLocalIterator()
    while block := [tuple(x) for x in islice(rows, block_items)]:
        yield ItemIndex(block, weights, n_words, similarity)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                         block_items: int = 20_000) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word``, ``similarity``: items found in documents, best place each.

    Null and empty texts and items hold nothing. An item with fewer words than a shingle is found
    where its words stand in order. Case of A to Z and white space don't matter. A document or
    an item that is listed twice is reported once for each row of documents. Other columns
    are ignored.
    """
    schema = "doc_id long, item_id long, first_word int, similarity double"

    def search(index: ItemIndex):
        def run(batches: Batches) -> Batches:
            for batch in batches:
                found = index.search(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([row for row, _ in found], pa.int64())),
                     pa.array([index.ids[item] for _, item in found], pa.int64()),
                     pa.array([place for _, place in found.values()], pa.int32()),
                     pa.array([score for score, _ in found.values()], pa.float64())],
                    ["doc_id", "item_id", "first_word", "similarity"])
        return run

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    result = docs.sparkSession.createDataFrame([], schema)
    for index in _blocks(benchmark, shingle_words, similarity, block_items):
        result = result.union(map_batches(rows, search(index), schema))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                      block_items: int = 20_000) -> DataFrame:
    """The documents in which ``find_benchmark_items`` finds nothing, with all columns; no shuffle."""
    def clean(index: ItemIndex):
        def run(batches: Batches) -> Batches:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[row for row, _ in index.search(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))
        return run

    schema = StructType(docs.schema.fields)
    for index in _blocks(benchmark, shingle_words, similarity, block_items):
        docs = map_batches(docs, clean(index), schema)
    return docs
