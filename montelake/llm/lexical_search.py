"""Ranked word search: the best documents for each of many queries, with exact scores.

Each task indexes the documents that it reads: a list for every query term, with the documents in
which it has the highest impact first. For a query these lists are read in step from the top,
without looking a document up in any of them. What has been read of a document is its lowest
possible score; the next impacts of the lists in which it has not come up yet give the highest.
Reading goes on until every document that can still be among the best has its full score, ties
included. The best of all tasks are then ranked together.

A term is a run of ASCII letters, digits and characters beyond ASCII, with A to Z lowered. Scores
follow BM25 in whole numbers, so they are the same on every machine.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from montelake.llm.common import Batches, map_batches, stored

#: Query terms, repeats included, that are searched for in one pass over the documents.
BLOCK_TERMS = 500_000
#: Index entries that a task holds at a time, and entries read of each list in the first step.
INDEX_ENTRIES, FIRST_READ = 1 << 21, 128
_SLICE_BYTES = 1 << 20
_TERM, _GAP = re.compile(rb"[0-9A-Za-z\x80-\xff]+"), re.compile(rb"[^0-9A-Za-z\x80-\xff]")
_RESULT = "query long, item_id long, doc_id long, score long"


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a UTF-8 text, a slice at a time."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + _SLICE_BYTES)
        end = gap.start() if gap else len(text)
        yield _TERM.findall(text[start:end].lower())
        start = end


def _query_blocks(items: DataFrame) -> Iterator[list[tuple[int, int | None, Counter]]]:
    """Number, id and term counts of the different items, about ``BLOCK_TERMS`` terms at a time."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    for number, row in enumerate(rows.toLocalIterator()):
        terms = Counter(t for part in _terms((row.text or "").encode()) for t in part)
        block.append((number, row.item_id, terms))
        size += terms.total()
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _count_terms(numbers: dict[bytes, int]):
    """For each document with terms: how many, and which of the numbered ones how often."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            texts, rows, lengths, terms, counts = batch.column("text").cast(pa.large_binary()), [], [], [], []
            for row, text in enumerate(texts):
                n, found = 0, Counter()
                for part in _terms(text.as_py() or b""):
                    n += len(part)
                    found.update(map(numbers.get, part))
                if n:
                    found.pop(None, None)
                    rows.append(row)
                    lengths.append(n)
                    terms.append(np.fromiter(found.keys(), np.int32, len(found)).tobytes())
                    counts.append(np.fromiter(found.values(), np.int64, len(found)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(lengths, pa.int64()),
                 pa.array(terms, pa.binary()), pa.array(counts, pa.binary())], ["doc_id", "n_terms", "terms", "counts"])
    return run


def _documents_of_terms(n_terms: int):
    def run(batches: Batches) -> Batches:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=n_terms)
        term = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], ["term", "n"])
    return run


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], n_documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that are or tie with the ``k`` best, and their scores.

    ``lists`` has for each term the documents, numbered from 0, and their impacts, highest first.
    """
    low, read, step = np.zeros(n_documents, np.int64), 0, FIRST_READ
    while True:
        for documents, impacts in lists:
            low[documents[read:read + step]] += impacts[read:read + step]
        read += step
        step = read
        ahead = [int(impacts[read]) if read < len(impacts) else 0 for _, impacts in lists]
        high = low + sum(ahead)
        for (documents, _), following in zip(lists, ahead):
            if following:
                high[documents[:read]] -= following
        floor = max(1, int(np.partition(low, -k)[-k])) if n_documents >= k else 1
        possible = np.nonzero(high >= floor)[0]
        if (high[possible] == low[possible]).all():
            return possible, low[possible]


def _search(queries: list[tuple[int, int | None, list[tuple[int, int]]]], n_terms: int, n_documents: int, length: int, k: int):
    """The ``k`` best documents of each task's parts for ``queries`` (number, id, weight of each term)."""
    def search(ids, lengths, terms, counts) -> pa.RecordBatch:
        document = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
        term, count = np.concatenate(terms), np.concatenate(counts)
        norm = 25 + 75 * lengths * n_documents // length
        impact = 1_000_000_000 * count // (1000 * count + 8 * norm[document])
        order = np.lexsort((-impact, term))
        document, impact = document[order], impact[order]
        bounds = np.searchsorted(term[order], np.arange(n_terms + 1))
        found = []
        for number, item, weights in queries:
            lists = [(document[bounds[t]:bounds[t + 1]], weight * impact[bounds[t]:bounds[t + 1]])
                     for t, weight in weights if bounds[t] < bounds[t + 1]]
            if lists:
                best, scores = best_documents(lists, len(ids), k)
                first = np.lexsort((ids[best], -scores))[:k]
                found += [(number, item, d, s) for d, s in zip(ids[best[first]].tolist(), scores[first].tolist())]
        columns = zip(*found) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "item_id", "doc_id", "score"])

    def run(batches: Batches) -> Batches:
        ids, lengths, terms, counts, size = [], [], [], [], 0
        for batch in batches:
            for doc_id, n, t, c in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "n_terms", "terms", "counts"))):
                ids.append(doc_id)
                lengths.append(n)
                terms.append(np.frombuffer(t, np.int32))
                counts.append(np.frombuffer(c, np.int64))
                size += len(terms[-1])
                if size >= INDEX_ENTRIES:
                    yield search(np.array(ids), np.array(lengths), terms, counts)
                    ids, lengths, terms, counts, size = [], [], [], [], 0
        if ids:
            yield search(np.array(ids), np.array(lengths), terms, counts)
    return run


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Equal scores rank by ``doc_id``. Null and empty texts have no terms and are neither
    found nor counted. Documents without ``doc_id`` count in the statistics but can't be found;
    repeated documents are found one by one. Repeated items are searched for once, different texts
    with one ``item_id`` each on their own.

    The items go through the driver, in blocks of at least ``BLOCK_TERMS`` terms. Each block takes one pass over
    the texts and one over the counts of its terms.
    """
    spark, results = docs.sparkSession, []
    for block in _query_blocks(items):
        numbers = {t: i for i, t in enumerate(dict.fromkeys(t for _, _, terms in block for t in terms))}
        counted = stored(map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), _count_terms(numbers),
                                     "doc_id long, n_terms long, terms binary, counts binary"))
        n_documents, length = counted.agg(F.count("*"), F.sum("n_terms")).first()
        if not n_documents:
            break
        held = dict(map_batches(counted.select("terms"), _documents_of_terms(len(numbers)), "term long, n long")
                    .groupBy("term").agg(F.sum("n")).collect())
        weight = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(numbers))]
        queries = [(number, item, [(i, n * weight[i]) for t, n in terms.items() if weight[i := numbers[t]]])
                   for number, item, terms in block]
        results.append(stored(map_batches(counted.where("doc_id IS NOT NULL"),
                                          _search(queries, len(numbers), n_documents, length, k), _RESULT)))
    found = spark.createDataFrame([], _RESULT)
    for result in results:
        found = found.union(result)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
