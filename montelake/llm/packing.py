"""Packing of whole documents into training sequences of one length.

Tasks encode documents and best-fit them into sequences, longest first. Sequences that are nearly
full are done. The others are treated as items of their own: in further rounds the rests of many tasks
meet in fewer ones and are fitted together, until one task has seen all rests or a round joins hardly any.
"""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from montelake.llm.bpe import byte_characters
from montelake.llm.common import Batches, map_batches, stored
from montelake.operators.joins import join_lookup

#: Tokens that a task fits together, and rests that it does in later rounds.
BLOCK_TOKENS, BLOCK_RESTS = 1 << 22, 50_000
#: Share of a sequence that may stay empty.
NEARLY_FULL = 0.998
#: The split of byte-level vocabularies into words, which their files name without spelling it out.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Encodes texts like the tokenizers library does with the same byte-level file, several times as fast."""

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        model, split = spec["model"], spec["pre_tokenizer"]
        ids, of = model["vocab"], {c: b for b, c in enumerate(byte_characters())}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merged = [ids[a + b] for a, b in pairs]
        if split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"] or merged != sorted(merged):
            raise ValueError("not a plain byte-level vocabulary with ids in the order of its merges")
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        ranks = {bytes(map(of.__getitem__, token)): i for token, i in ids.items() if token not in special}
        self.fast = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4")
        except ValueError:  # its pattern search gives up on very long runs of white space
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each item and its place there; longest first, each into the bin that it fills best."""
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room, rooms, opened = [[] for _ in range(capacity + 1)], 0, 0  # bit r of rooms: some bin has room for r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[item], places[item] = chosen, capacity - room
        by_room[room - length].append(chosen)
        rooms |= 1 << room - length
        if room == length:
            rooms ^= 1
    return bins, places


def _encode_and_fit(vocabulary: str, capacity: int, end_id: int):
    def run(batches: Batches) -> Batches:
        encoder, first_bin = ByteEncoder(vocabulary), TaskContext.get().partitionId() << 36
        ids, pieces, tokens, size = [], [], [], 0

        def fitted() -> pa.RecordBatch:
            nonlocal first_bin
            number, start, length = np.array(pieces, np.int64).reshape(-1, 3).T
            bins, places = best_fit(length, capacity)
            out = pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(number.astype(np.int32)), pa.array(start), pa.array(length),
                 pa.array(tokens, pa.binary()), pa.array(bins + first_bin), pa.array(places)],
                ["doc_id", "piece", "start", "length", "token_ids", "bin", "place"])
            first_bin += len(bins)
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                encoded = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                bounds = [0, *range((len(encoded) - 1) % capacity + 1, len(encoded) + 1, capacity)]
                for number, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    ids.append(doc_id)
                    pieces.append((number, start, end - start))
                    tokens.append(encoded[start:end].tobytes())
                size += len(encoded)
                if size >= BLOCK_TOKENS:
                    yield fitted()
                    ids, pieces, tokens, size = [], [], [], 0
        if ids:
            yield fitted()
    return run


def _fit_rests(capacity: int):
    """Rests fitted together; a new sequence has the number of the first rest that went into it."""
    def run(batches: Batches) -> Batches:
        table = pa.Table.from_batches(list(batches))
        if len(table):
            rests, lengths = (table.column(c).to_numpy() for c in ("bin", "length"))
            bins, places = best_fit(lengths, capacity)
            first = np.zeros(len(rests), np.int64)
            first[bins[places == 0]] = rests[places == 0]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (rests, lengths, first[bins], places)],
                                             ["bin", "length", "into", "shift"])
    return run


def _join_rests(pieces: DataFrame, capacity: int) -> DataFrame:
    """For every rest the sequence ``into`` which it went in the end, and its place ``shift`` there."""
    def open_ones(lengths: DataFrame) -> DataFrame:
        return stored(lengths.where(F.col("length") < NEARLY_FULL * capacity))

    rests = open_ones(pieces.groupBy("bin").agg(F.sum("length").alias("length")))
    moved = rests.select("bin", F.col("bin").alias("into"), F.lit(0).cast("long").alias("shift"))
    count = rests.count()
    while count > 1:
        tasks = -(-count // BLOCK_RESTS)
        fitted = stored(map_batches(rests.repartition(tasks), _fit_rests(capacity), "bin long, length long, into long, shift long"))
        step = fitted.select(F.col("bin").alias("into"), F.col("into").alias("next"), F.col("shift").alias("further"))
        moved = stored(moved.join(step, "into", "left").select(
            "bin", F.coalesce("next", "into").alias("into"), (F.col("shift") + F.coalesce("further", F.lit(0))).alias("shift")))
        left = fitted.groupBy(F.col("into").alias("bin")).agg(F.sum("length").alias("length"))
        joined = count - left.count()
        if tasks == 1 or joined < count / 100:
            break
        rests = open_ones(left)
        count = rests.count()
    return moved


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every document's tokens, each followed by ``end_id``, in sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length``, ``token_ids`` (packed little-endian 32-bit integers), ``sequence_id`` and ``offset``,
    its place in the sequence; pieces follow each other without gaps. Only documents longer than a
    sequence are cut; all their pieces but the first fill one. Null and empty texts are ``end_id`` alone.
    Repeated rows are packed one by one and other columns are ignored. The driver reads the vocabulary file.
    """
    vocabulary = Path(vocabulary_path).read_text(encoding="utf-8")
    pieces = stored(map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), _encode_and_fit(vocabulary, capacity, end_id),
        "doc_id long, piece int, start long, length long, token_ids binary, bin long, place long"))
    placed = join_lookup(pieces, _join_rests(pieces, capacity), "bin", "left")
    return placed.select("doc_id", "piece", "start", "length", "token_ids", F.coalesce("into", "bin").alias("sequence_id"),
                         (F.col("place") + F.coalesce("shift", F.lit(0))).alias("offset"))
