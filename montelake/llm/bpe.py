"""Byte-pair encoding and decoding of whole texts with a given vocabulary file.

New words of a batch are encoded together: an index maps each adjacent pair to all its
positions, and the merge rules that occur are applied in ascending rank, each at all its
positions at once, which updates only the lists of the neighbouring pairs. Words repeat, so a
task keeps what it has encoded, up to a bound, and releases it at its end.

The vocabulary file is the JSON of the tokenizers library for a BPE model that marks word
ends, lowers the case and drops white space. Token ids are unsigned 32-bit integers, little-endian,
packed one after the other: the form in which training reads them.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from montelake.llm.common import Batches, map_batches

#: Bytes of encoded words, with what Python adds to each, that a task keeps before it starts anew.
KEPT_BYTES, _ENTRY_BYTES = 32 << 20, 180
_SLICE_CHARACTERS = 1 << 17
#: Above Latin letters, Unicode versions and composed forms matter; the library handles those texts.
_BEYOND_LATIN = re.compile("[^\x00-\x1b\x20-ɏ]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordEncoder:
    """Encodes texts like the tokenizers library does with the same file."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        model, self.suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in model["merges"]]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(self.merges)}
        self.special = {x["content"]: array("I", [x["id"]]).tobytes() for x in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.normalizer = Tokenizer.from_str(vocabulary).normalizer
        self.characters = byte_characters()
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def pieces(self, text: str) -> list[str]:
        """Words of a text, special tokens included."""
        if self.split_special and self.split_special.search(text):
            parts = self.split_special.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._words(part))]
        return self._words(text)

    def _words(self, text: str) -> list[str]:
        text = self.normalizer.normalize_str(text) if _BEYOND_LATIN.search(text) else text.lower()
        return self.words.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of every text."""
        pieces = [self.pieces(text) for text in texts]
        if self.known_bytes > KEPT_BYTES:
            self.known, self.known_bytes = {}, 0
        new = set().union(*pieces) - self.known.keys() - self.special.keys()
        self.known.update(self.special)
        self.learn(list(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in pieces]

    def learn(self, words: list[str]) -> None:
        """Encode new words together by their pair occurrences."""
        symbols, starts = [], []
        for word in words:
            starts.append(len(symbols))
            units = [self.characters[b] for b in word.encode()]
            units[-1] += self.suffix
            symbols += [self.ids[u] for u in units]
            symbols.append(-1)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        ranks, places, active = self.ranks, {}, []

        def note(position: int) -> None:
            rank = ranks.get((symbols[position], symbols[after[position]]))
            if rank is not None:
                if rank in places:
                    places[rank].append(position)
                else:
                    places[rank] = [position]
                    heapq.heappush(active, rank)

        for position in range(len(symbols) - 1):
            note(position)
        while active:
            rank = heapq.heappop(active)
            first, second, merged = self.merges[rank]
            for position in sorted(places.pop(rank)):
                following = after[position]
                if symbols[position] != first or symbols[following] != second:
                    continue
                symbols[position], symbols[following] = merged, -2
                after[position] = after[following]
                before[after[following]] = position
                note(position)
                if before[position] >= 0:
                    note(before[position])
        for word, start, end in zip(words, starts, [*starts[1:], len(symbols)]):
            self.known[word] = array("I", [s for s in symbols[start:end] if s >= 0]).tobytes()
            self.known_bytes += _ENTRY_BYTES + len(word) + len(self.known[word])


def encode_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row; null and empty texts have no tokens.

    Special tokens that stand in a text are encoded as such; none are added. Repeated rows are
    encoded alike and other columns are ignored. The driver reads the vocabulary file.
    """
    vocabulary = Path(vocabulary_path).read_text(encoding="utf-8")

    def run(batches: Batches) -> Batches:
        encoder = WordEncoder(vocabulary)
        for batch in batches:
            texts, part, size, start = batch.column("text"), [], 0, 0
            for row in range(len(batch)):
                part.append(texts[row].as_py() or "")
                size += len(part[-1])
                if size > _SLICE_CHARACTERS or row == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(start, len(part)), pa.array(encoder.encode(part), pa.binary())],
                        ["doc_id", "token_ids"])
                    part, size, start = [], 0, row + 1

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run,
                       "doc_id long, token_ids binary")


def decode_tokens(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` (doc_id, token_ids) with ``text``: the tokens as the vocabulary spells them, joined by spaces.

    That is what the tokenizers library returns for a file without decoder. Null has no tokens.
    """
    spec = json.loads(Path(vocabulary_path).read_text(encoding="utf-8"))
    if spec.get("decoder"):
        raise ValueError("only vocabularies without a decoder of their own are supported")
    names = {i: token for token, i in spec["model"]["vocab"].items()} | {x["id"]: x["content"] for x in spec["added_tokens"]}
    names = [names.get(i, "") for i in range(max(names) + 1)]

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [" ".join(map(names.__getitem__, array("I", ids.as_py() or b""))) for ids in part.column("token_ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"])

    return map_batches(encoded.select("doc_id", "token_ids"), run, "doc_id long, token_ids binary, text string")
