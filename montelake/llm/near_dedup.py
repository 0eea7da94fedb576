"""Near-duplicate groups by MinHash signatures and a multi-index Hamming join.

Every document has a signature of ``COMPONENTS`` 16-bit minima over its word shingles. Two sets
with Jaccard similarity s disagree in a component with probability 1 - s. The radius is the number of differences that a pair at the
threshold exceeds with a probability below ``MISS``. All signatures within the radius are found:
cut into more than half as many chunks, two of them must have a chunk with at most one
difference. That one is enumerated by leaving out each component of a chunk in turn, which
gives ``COMPONENTS`` index keys a document. Full shingle sets confirm each link.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from montelake.llm.common import Batches, map_batches, stored, texts_by_row
from montelake.llm.components import connected_components
from montelake.llm.words import mix, split_words

COMPONENTS, MISS = 40, 5e-4
#: Index buckets up to this size are compared pair by pair, which stays linear in the documents.
SMALL_BUCKET = 12
#: Slots in which shingles are counted to tell rare ones from common ones, and the width of size classes as a logarithm.
FREQUENCY_SLOTS, SIZE_CLASS = 1 << 18, math.log(1.04)
_FACTORS = mix(np.arange(1001, 1001 + COMPONENTS, dtype=np.uint64)) | np.uint64(1)
_PLACES = mix(np.arange(2001, 2001 + COMPONENTS, dtype=np.uint64)) | np.uint64(1)


def chunks_for(similarity: float) -> int:
    """Fewest equal chunks whose radius, twice their number less one, fits the similarity."""
    def beyond(radius: int) -> float:
        return sum(math.comb(COMPONENTS, k) * (1 - similarity) ** k * similarity ** (COMPONENTS - k)
                   for k in range(radius + 1, COMPONENTS + 1))

    for chunks in (n for n in range(1, COMPONENTS // 2 + 1) if COMPONENTS % n == 0):
        if beyond(2 * chunks - 1) < MISS:
            return chunks
    raise ValueError(f"similarity {similarity} is too low for {COMPONENTS} components")


def _shingle_sets(batch: pa.RecordBatch, n_words: int):
    """Row and sorted distinct shingle hashes of each text that has words."""
    for words in split_words(batch.column("text"), lower=True):
        first, hashes = words.sequences(n_words)
        bounds = np.searchsorted(first, words.offsets)
        whole = None
        for i in range(len(words.offsets) - 1):
            if words.offsets[i] == words.offsets[i + 1]:
                continue
            if bounds[i] < bounds[i + 1] and words.offsets[i + 1] - words.offsets[i] >= n_words:
                yield words.first_row + i, np.unique(hashes[bounds[i]:bounds[i + 1]])
            else:
                whole = words.whole_texts() if whole is None else whole
                yield words.first_row + i, whole[i:i + 1]


def _signature(shingles: np.ndarray) -> bytes:
    minima = np.empty(COMPONENTS, np.uint64)
    for j, factor in enumerate(_FACTORS):
        minima[j] = (shingles * factor).min()
    return (mix(minima) >> np.uint64(48)).astype(np.uint16).tobytes()


def _describe(n_words: int):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            n, sets, signatures = np.zeros(len(batch), np.int64), [b""] * len(batch), [b""] * len(batch)
            for row, shingles in _shingle_sets(batch, n_words):
                n[row] = len(shingles)
                sets[row] = np.array([mix(shingles).sum(), mix(shingles * _FACTORS[0]).sum()]).tobytes()
                signatures[row] = _signature(shingles)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(n), pa.array(sets, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "text_key", "n_shingles", "set_key", "signature"])
    return run


def _index_keys(chunks: int):
    def run(batches: Batches) -> Batches:
        size = COMPONENTS // chunks
        for batch in batches:
            signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
            terms = (signatures.reshape(-1, COMPONENTS).astype(np.uint64) + np.uint64(1)) * _PLACES
            sums = np.repeat(terms.reshape(-1, chunks, size).sum(axis=2), size, axis=1)
            keys = mix(sums - terms + np.arange(COMPONENTS, dtype=np.uint64))
            rows = np.repeat(np.arange(len(batch)), COMPONENTS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), batch.column("id").take(pa.array(rows))], ["key", "id"])
    return run


def _list_sets(n_words: int):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row, shingles in _shingle_sets(batch, n_words):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, 1), pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))],
                    ["id", "shingles"])
    return run


def _sets_of(ids: DataFrame, classes: DataFrame, docs: DataFrame, n_words: int) -> DataFrame:
    """``id`` and full ``shingles`` of the classes that ``ids`` names, each once."""
    wanted = ids.distinct().join(classes.select("id", "text_key"), "id")
    texts = docs.select(F.col("doc_id").alias("id"), "text_key", "text").join(wanted, ["id", "text_key"])
    return map_batches(texts.select("id", "text"), _list_sets(n_words), "id long, shingles array<long>").dropDuplicates(["id"])


def _alike(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose set sizes and signatures allow the similarity."""
    known = classes.select("id", F.col("n_shingles").alias("n"), "signature")
    of_a, of_b = (known.select(*[F.col(c).alias(f"{c}_{side}") for c in known.columns]) for side in "ab")
    return (pairs.join(of_a, F.col("a") == F.col("id_a")).join(of_b, F.col("b") == F.col("id_b"))
            .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * round(similarity * 100))
            .where(_differences("signature_a", "signature_b") < 2 * chunks_for(similarity)).select("a", "b"))


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, n_words: int, similarity: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    near = stored(pairs)
    sets = _sets_of(near.select(F.col("a").alias("id")).union(near.select("b")), classes, docs, n_words)
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (near.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .where(common * 100 >= round(similarity * 100) * (F.size("of_a") + F.size("of_b") - common))
            .select("a", "b"))


def _shingles(column: pa.Array):
    return (np.asarray(x.values) for x in column)


def _count_slots(batches: Batches) -> Batches:
    total = np.zeros(FREQUENCY_SLOTS, np.int64)
    for batch in batches:
        for shingles in _shingles(batch.column("shingles")):
            total += np.bincount(shingles % FREQUENCY_SLOTS, minlength=FREQUENCY_SLOTS)
    slot = np.nonzero(total)[0]
    yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "n"])


def _rarest(frequency: np.ndarray, percent: int):
    """Rows by which two similar sets meet: shingles, rarest first, with the size class of the smaller set."""
    def common(a, b):
        return -(-percent * (a + b) // (100 + percent))

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row, shingles in enumerate(_shingles(batch.column("shingles"))):
                n = len(shingles)
                shingles = shingles[np.lexsort((shingles, frequency[shingles % FREQUENCY_SLOTS]))]
                sizes = np.arange(-(-percent * n // 100), n + 1)
                classes, first = np.unique((np.log(sizes) / SIZE_CLASS).astype(np.int32), return_index=True)
                lengths = np.append(n - common(n, sizes[first]) + 1, n - common(n, n) + 1)
                size_class = np.repeat(np.append(classes, classes[-1]), lengths)
                larger = np.repeat(np.arange(len(lengths)) < len(classes), lengths)
                item = np.concatenate([shingles[:length] for length in lengths])
                same = pa.array(np.full(len(item), row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(same), batch.column("component").take(same), pa.array(np.full(len(item), n)),
                     pa.array(item), pa.array(size_class), pa.array(larger)], ["id", "component", "n", "item", "size_class", "larger"])
    return run


def _pairs_by_shingles(members: DataFrame, classes: DataFrame, docs: DataFrame, n_words: int, similarity: float) -> DataFrame:
    """Pairs (a, b) of ``members`` (id, component) that can be similar; none that is goes missing.

    Sets of m and n shingles are similar when they share at least k = s * (m + n) / (1 + s). In any
    fixed order, their first common shingle then has at least k - 1 others after it in both. So
    only the first n - k + 1 of each can bring them together. Rare shingles come first: a
    passage that many texts share joins none that differ otherwise. As k depends on
    both sizes, larger sets look for smaller ones by size class. The order rests on counts by hash slot, which
    are as many for any corpus.
    """
    sets = stored(_sets_of(members.select("id"), classes, docs, n_words).join(members, "id"))
    counts = map_batches(sets.select("shingles"), _count_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(FREQUENCY_SLOTS, np.int64)
    frequency[counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    rows = stored(map_batches(sets, _rarest(frequency, round(similarity * 100)),
                              "id long, component long, n long, item long, size_class int, larger boolean"))
    a, b = rows.where("NOT larger").alias("a"), rows.where("larger").alias("b")
    met = a.join(b, F.expr("a.item = b.item AND a.size_class = b.size_class AND a.component <> b.component "
                           "AND (a.n < b.n OR a.n = b.n AND a.id < b.id)"))
    return met.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def _differences(a: str, b: str):
    place = F.sequence(F.lit(0), F.lit(COMPONENTS - 1))
    return F.size(F.filter(place, lambda i: F.substring(F.col(a), i * 2 + 1, 2) != F.substring(F.col(b), i * 2 + 1, 2)))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, similarity: float = 0.85) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when the Jaccard similarity of their distinct word shingles reaches
    ``similarity``; ``component_id`` is the smallest ``doc_id`` that links lead to. Shorter
    texts have their whole word sequence as one shingle; empty ones have none and no links.
    Rows without ``doc_id`` are described but never linked. Other columns are ignored.

    Documents with equal sets form a class, and one of each class is compared. In an index
    bucket each class is first compared with the bucket's smallest id, which joins large groups
    of copies by a star of links. Then only classes of different components are left to
    compare with each other: pair by pair in small buckets, by rare common shingles in crowded ones.
    """
    rows = texts_by_row(docs)
    described = stored(map_batches(rows, _describe(shingle_words),
                                        "doc_id long, text_key long, n_shingles long, set_key binary, signature binary"))
    classes = stored(described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
                          .agg(F.min(F.struct("doc_id", "text_key", "signature", "n_shingles")).alias("first"))
                          .select("set_key", F.col("first.doc_id").alias("id"), "first.text_key", "first.signature", "first.n_shingles"))
    keys = map_batches(classes.select("id", "signature"), _index_keys(chunks_for(similarity)), "key long, id long")
    buckets = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    members = stored(keys.join(buckets.select("key", "first"), "key"))
    stars = members.where("first < id").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_confirmed(_alike(stars, classes, similarity), classes, rows, shingle_words, similarity))
    groups = connected_components(links)

    grouped = members.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    open_keys = (grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                            F.count("*").alias("size"))
                 .where("low < high").select("key", "size"))
    left = stored(grouped.join(open_keys, "key"))
    a, b = left.where(F.col("size") <= SMALL_BUCKET).alias("a"), left.alias("b")
    across = (a.join(b, F.expr("a.key = b.key AND a.id < b.id AND a.component <> b.component"))
              .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct().join(stars, ["a", "b"], "left_anti"))
    crowded = left.where(F.col("size") > SMALL_BUCKET).select("id", "component").distinct()
    pairs = _alike(across, classes, similarity).union(_pairs_by_shingles(crowded, classes, rows, shingle_words, similarity))
    more = _confirmed(pairs.distinct(), classes, rows, shingle_words, similarity)
    # the groups found so far are the nodes that further links join, few as they are
    of_a, of_b = (groups.select(F.col("id").alias(side), F.col("component").alias(f"component_{side}")) for side in "ab")
    joined = connected_components(more.join(of_a, "a", "left").join(of_b, "b", "left").select(
        F.coalesce("component_a", "a").alias("a"), F.coalesce("component_b", "b").alias("b")))

    owners = (classes.select("set_key", "id").join(groups, "id", "left")
              .select("set_key", F.coalesce("component", "id").alias("id")).join(joined, "id", "left")
              .select("set_key", F.coalesce("component", "id").alias("component_id")))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (described.join(owners, "set_key", "left").withColumn("component_id", own)
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def keep_first_of_group(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents whose near-duplicate group has a smaller ``doc_id``; all columns stay.

    Of rows with the same ``doc_id`` and text one stays. Rows without ``doc_id`` all do.
    """
    gone = near_duplicates(docs, shingle_words, similarity).where("NOT kept").select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti")
    repeated = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    return (kept.join(repeated, "doc_id", "left_anti")
            .unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])))
