"""Exact deduplication with radix tries that own the smallest id of every text.

Texts are compared as whole byte strings. Each scan task first inserts its texts into a trie
of its own, so a text with very many copies leaves a task once. What is left is dealt out by
length and content hash, where tries merge the partial owners. The sort puts equal hashes
together, so a task holds the subtree of one hash at a time and Spark spills the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from montelake.llm.common import Batches, map_batches

#: Bytes of text that the trie of a scan task holds before it hands over its largest subtree.
TRIE_BYTES = 32 << 20
_OUT_ROWS = 1000


def _common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


class _Node:
    __slots__ = ("edge", "children", "owner", "copies")

    def __init__(self, edge: bytes, owner: int | None = None, copies: int = 0):
        self.edge, self.owner, self.copies, self.children = edge, owner, copies, {}


class RadixTrie:
    """Byte strings with path compression; where a string ends stand its smallest id and its count."""

    def __init__(self):
        self.root, self.n_bytes = _Node(b""), 0

    def insert(self, text: bytes, owner: int | None, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                self.n_bytes += len(text) - at + 200
                node, at = child, len(text)
                continue
            rest = text[at:at + len(child.edge)]
            same = _common_prefix(child.edge, rest)
            if same < len(child.edge):
                upper = _Node(child.edge[:same])
                child.edge = child.edge[same:]
                upper.children[child.edge[0]] = child
                node.children[text[at]] = child = upper
            node, at = child, at + same
        node.copies += copies
        if node.owner is None or (owner is not None and owner < node.owner):
            node.owner = owner

    def take(self, node: _Node | None = None, prefix: bytes = b"") -> Iterator[tuple[bytes, int | None, int]]:
        """All strings of a subtree with owner and count."""
        stack = [(node or self.root, prefix)]
        while stack:
            node, prefix = stack.pop()
            text = prefix + node.edge
            if node.copies:
                yield text, node.owner, node.copies
            stack.extend((child, text) for child in node.children.values())

    def spill(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Hand over and forget the subtree below the root that holds most bytes."""
        def held(node: _Node) -> int:
            total, stack = 0, [node]
            while stack:
                node = stack.pop()
                total += len(node.edge) + 200
                stack.extend(node.children.values())
            return total

        sizes = {key: held(child) for key, child in self.root.children.items()}
        largest = max(sizes, key=sizes.get)
        self.n_bytes -= sizes[largest]
        yield from self.take(self.root.children.pop(largest))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    part, held = [], 0
    for row in rows:
        part.append(row)
        held += len(row[0])
        if len(part) == _OUT_ROWS or held > TRIE_BYTES // 4:
            yield pa.RecordBatch.from_arrays([pa.array(x, t.type) for x, t in zip(zip(*part), schema)], schema=schema)
            part, held = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(x, t.type) for x, t in zip(zip(*part), schema)], schema=schema)


def _scan_tries(batches: Batches) -> Batches:
    def owners():
        trie = RadixTrie()
        for batch in batches:
            for text, doc_id in zip(batch.column("text"), batch.column("doc_id").to_pylist()):
                trie.insert(text.as_py(), doc_id)
                while trie.n_bytes > TRIE_BYTES and trie.root.children:
                    yield from trie.spill()
        yield from trie.take()
    yield from _batches(owners(), pa.schema([("text", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())]))


def _merge_tries(batches: Batches) -> Batches:
    def owners():
        trie, current = RadixTrie(), None
        for batch in batches:
            columns = [batch.column(x) for x in ("text_sha256", "text", "keep_id", "group_size")]
            for digest, text, keep_id, group_size in zip(*columns):
                if (digest := digest.as_py()) != current:
                    yield from ((current, *x) for x in finished(trie, current))
                    trie, current = RadixTrie(), digest
                trie.insert(text.as_py(), keep_id.as_py(), group_size.as_py())
        yield from ((current, *x) for x in finished(trie, current))

    def finished(trie: RadixTrie, digest: str | None):
        texts = list(trie.take())
        if len(texts) > 1:
            raise ValueError(f"different texts share the SHA-256 {digest}")
        return [(len(text), keep_id, group_size) for text, keep_id, group_size in texts]

    yield from _batches(owners(), pa.schema([("text_sha256", pa.string()), ("n_bytes", pa.int32()),
                                             ("keep_id", pa.int64()), ("group_size", pa.int64())]))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of its text.

    Runs of white space count as one space and null as the empty text. The smallest ``doc_id``
    stays. A null ``doc_id`` gives way to any other; in a group without any, ``keep_id`` is null
    and all rows are kept. Rows that repeat both ``doc_id`` and text share their flags.
    Other columns are ignored.
    """
    text = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode(text, "UTF-8").alias("text"))
    digest = [F.sha2("text", 256).alias("text_sha256"), F.octet_length("text").alias("n_bytes")]
    partial = map_batches(rows, _scan_tries, "text binary, keep_id long, group_size long")
    owners = map_batches(partial.select("*", *digest).repartition("n_bytes", "text_sha256")
                         .sortWithinPartitions("n_bytes", "text_sha256"), _merge_tries,
                         "text_sha256 string, n_bytes int, keep_id long, group_size long")
    return (rows.select("doc_id", *digest).join(owners, ["n_bytes", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
