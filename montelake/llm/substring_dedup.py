"""Removal of word spans that already stand in an earlier document.

A window is ``min_words`` consecutive words of one document. A word goes when some window
over it also occurs in a document with a smaller ``doc_id``. Comparing every window of the
corpus would shuffle one row per word, so windows are narrowed down first: each window is
represented by its anchor, the short word sequence in it with the smallest hash. Equal windows
have equal anchors, so only windows whose anchor occurs in two documents can repeat.

Neighbouring windows with one anchor form a stretch. A stretch that an earlier document has
too is repeated as a whole. Only the first document with a stretch is compared in part, with
other first documents: the smallest ``doc_id`` of a window is always among them.

This comparison uses suffix automata. The anchors divide the reference into shards, and as equal
windows share an anchor, a stretch only has to meet the shard of its own. Each shard is read by
ascending ``doc_id``: a document's stretches run through the automaton of all earlier documents,
which gives the longest match at every word, and are then added to it. An automaton holds at most
``shard_words`` words. The windows of anchors with more, such as those of a passage that very many
documents quote, are compared by their hashes, which needs no memory for a shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from montelake.llm.common import Batches, map_batches, stored, texts_by_row
from montelake.llm.suffix_automaton import SuffixAutomaton
from montelake.llm.words import Words, sliding_minima, split_words
from montelake.operators.joins import SALTS

ROW = ["doc_id", "text_key"]


def _windows(words: Words, min_words: int, anchor_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and anchor hash of every window."""
    first, hashes = words.sequences(anchor_words)
    per_window = min_words - anchor_words + 1
    anchors = sliding_minima(hashes, per_window)
    inside = first[per_window - 1:] - first[:len(anchors)] == per_window - 1
    starts = first[:len(anchors)][inside]
    text = words.text_of_word
    inner = text[starts] == text[starts + min_words - 1]
    return starts[inner], anchors[inside][inner]


def _emit_anchors(min_words: int, anchor_words: int):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for words in split_words(batch.column("text")):
                starts, anchors = _windows(words, min_words, anchor_words)
                rows = words.first_row + words.text_of_word[starts]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (anchors[1:] != anchors[:-1])
                picked = pa.array(rows[new])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(picked), batch.column("text_key").take(picked),
                     pa.array(anchors[new].view(np.int64))], ["doc_id", "text_key", "anchor"])
    return run


def _emit_stretches(min_words: int, anchor_words: int):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            shared = batch.column("anchors")
            for words in split_words(batch.column("text")):
                starts, anchors = _windows(words, min_words, anchor_words)
                text = words.text_of_word[starts]
                bounds = np.searchsorted(text, np.arange(len(words.offsets)))
                keep = np.zeros(len(starts), bool)
                for i in range(len(words.offsets) - 1):
                    own = slice(bounds[i], bounds[i + 1])
                    wanted = shared[words.first_row + i].values.to_numpy(zero_copy_only=False)
                    keep[own] = np.isin(anchors[own], wanted.view(np.uint64))
                starts, text, anchors = starts[keep], text[keep], anchors[keep]
                new = np.ones(len(starts), bool)
                new[1:] = (np.diff(starts) != 1) | (text[1:] != text[:-1]) | (anchors[1:] != anchors[:-1])
                first = np.nonzero(new)[0]
                n = np.diff(np.append(first, len(starts)))
                starts, text = starts[first], text[first]
                found = _spans_batch(batch, words, starts, text, n, words.ranges(starts, starts + n + min_words - 1))
                yield found.append_column("anchor", pa.array(anchors[first].view(np.int64)))
    return run


def _emit_words(min_words: int):
    """The text of every stretch, from its first to its last word."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            spans = batch.column("spans")
            for words in split_words(batch.column("text")):
                for i, offset in enumerate(words.offsets[:-1]):
                    row = words.first_row + i
                    start, n, anchor = spans[row].values.flatten()
                    first = start.to_numpy().astype(np.int64) + offset
                    last = first + n.to_numpy() + min_words - 2
                    texts = [words.data[a:b].tobytes() for a, b in zip(words.starts[first], words.ends[last])]
                    same = pa.array(np.full(len(first), row))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(same), batch.column("text_key").take(same), start, anchor,
                         pa.array(texts, pa.binary())], ["doc_id", "text_key", "start", "anchor", "words"])
    return run


def _match_earlier(min_words: int):
    """Runs of windows that an earlier document of the same shard has; rows come by anchor and ``doc_id``."""
    def run(batches: Batches) -> Batches:
        shard, doc, earlier, own = None, None, SuffixAutomaton(), []
        for batch in batches:
            rows, starts, counts = [], [], []
            columns = [batch.column(c).to_pylist() for c in ("anchor", "doc_id", "start", "words")]
            for row, (anchor, doc_id, start, text) in enumerate(zip(*columns)):
                if anchor != shard:
                    shard, doc, earlier, own = anchor, doc_id, SuffixAutomaton(), []
                elif doc_id != doc:
                    for words in own:
                        earlier.add(words)
                    doc, own = doc_id, []
                own.append(text.split())
                ends = np.nonzero(np.array(earlier.matches(own[-1])) >= min_words)[0]
                for part in np.split(ends, np.nonzero(np.diff(ends) > 1)[0] + 1):
                    if len(part):
                        rows.append(row)
                        starts.append(start + int(part[0]) - min_words + 1)
                        counts.append(len(part))
            picked = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(picked), batch.column("text_key").take(picked),
                 pa.array(starts, pa.int32()), pa.array(counts, pa.int32())], ["doc_id", "text_key", "start", "n"])
    return run


def _emit_windows(min_words: int):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            spans = batch.column("spans")
            for words in split_words(batch.column("text")):
                parts = [np.zeros(0, np.int64)]
                for i, offset in enumerate(words.offsets[:-1]):
                    start, n = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in spans[words.first_row + i].values.flatten())
                    parts.append(np.repeat(start + offset - np.cumsum(n) + n, n) + np.arange(n.sum()))
                starts = np.concatenate(parts)
                yield _spans_batch(batch, words, starts, words.text_of_word[starts], np.ones_like(starts),
                                   words.ranges(starts, starts + min_words))
    return run


def _spans_batch(batch: pa.RecordBatch, words: Words, starts: np.ndarray, text: np.ndarray, n: np.ndarray,
                 hashes: np.ndarray) -> pa.RecordBatch:
    """``n`` windows from ``start`` on and the hash of their words, with the row they come from."""
    picked = pa.array(words.first_row + text)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(picked), batch.column("text_key").take(picked),
         pa.array((starts - words.offsets[text]).astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(hashes.view(np.int64))],
        ["doc_id", "text_key", "start", "n", "hash"])


_SPANS = "doc_id long, text_key long, start int, n int, hash long"


def _cut(min_words: int):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            n_words, n_removed, texts = [], [], []
            spans = batch.column("spans")
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                words = text.as_py().split()
                n_words.append(len(words))
                if spans[i].is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    start, n = (x.to_numpy(zero_copy_only=False) for x in spans[i].values.flatten())
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + n + min_words - 1, -1)
                    words = [words[j] for j in np.nonzero(np.cumsum(edges[:-1]) == 0)[0]]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])
    return run


def remove_repeated_spans(docs: DataFrame, min_words: int = 50, anchor_words: int = 15, shard_words: int = 100_000) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the kept words of every row, joined by one space.

    Null and empty texts have no words. A row without ``doc_id`` has no place in the order: it
    keeps all its words and takes none from others. Rows with the same ``doc_id`` never take
    words from each other. Other columns are ignored.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    rows = texts_by_row(docs)
    known, unknown = rows.where("doc_id IS NOT NULL"), rows.where("doc_id IS NULL")
    spans = F.collect_list(F.struct("start", "n")).alias("spans")

    anchors = map_batches(known, _emit_anchors(min_words, anchor_words), "doc_id long, text_key long, anchor long")
    per_row = (anchors.join(_in_several_documents(anchors, "anchor"), "anchor")
               .groupBy(*ROW).agg(F.collect_set("anchor").alias("anchors")))
    stretches = map_batches(known.join(per_row, ROW).select(*ROW, "text", "anchors"),
                            _emit_stretches(min_words, anchor_words), f"{_SPANS}, anchor long")
    first = stretches.groupBy("hash").agg(F.min("doc_id").alias("first_doc"))
    stretches = stored(stretches.join(first, "hash")
                       .select(*ROW, "start", "n", "anchor", (F.col("doc_id") > F.col("first_doc")).alias("repeated")))

    owned = stretches.where("NOT repeated")
    shards = (owned.groupBy("anchor").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
                                          F.sum(F.col("n") + min_words - 1).alias("size"))
              .where("first_doc < last_doc").select("anchor", (F.col("size") > shard_words).alias("crowded")))
    owned = owned.join(shards, "anchor")

    few = owned.where("NOT crowded").groupBy(*ROW).agg(F.collect_list(F.struct("start", "n", "anchor")).alias("spans"))
    parts = map_batches(known.join(few, ROW).select(*ROW, "text", "spans"), _emit_words(min_words),
                        "doc_id long, text_key long, start int, anchor long, words binary")
    matched = map_batches(parts.repartition("anchor").sortWithinPartitions("anchor", "doc_id"), _match_earlier(min_words),
                          "doc_id long, text_key long, start int, n int")

    many = owned.where("crowded").groupBy(*ROW).agg(spans)
    windows = map_batches(known.join(many, ROW).select(*ROW, "text", "spans"), _emit_windows(min_words), _SPANS)
    # a window that very many documents have is dealt over SALTS tasks
    firsts = _in_several_documents(windows, "hash").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = windows.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SALTS)).cast("int"))
    windows = dealt.join(firsts, ["hash", "salt"]).where("doc_id > first_doc")
    repeated = (stretches.where("repeated").select(*ROW, "start", "n").union(matched).union(windows.select(*ROW, "start", "n"))
                .groupBy(*ROW).agg(spans))
    return map_batches(known.join(repeated, ROW, "left").select("doc_id", "text", "spans")
                       .union(unknown.select("doc_id", "text", F.lit(None).cast("array<struct<start:int,n:int>>"))),
                       _cut(min_words), "doc_id long, n_words long, n_removed long, text string")


def _in_several_documents(found: DataFrame, key: str) -> DataFrame:
    """Keys that occur under more than one ``doc_id``, with the smallest."""
    return (found.groupBy(key).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
            .where("first_doc < last_doc").select(key, "first_doc"))
