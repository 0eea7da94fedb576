"""The corpus operators as jobs over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from montelake.llm import (
    bpe, decontamination, exact_dedup, lexical_search, line_dedup, near_dedup, packing, secret_scan, sharding, substring_dedup,
    toxicity, whitening,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left per document once spans of 50 words from earlier documents are gone."""
    kept = substring_dedup.remove_repeated_spans(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def line_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document less its repeated runs of lines, with the number of lines removed."""
    cut = line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_lines_removed", "text")


def secret_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts by pattern and the places of all spans."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = {kind: F.size(kinds) - F.size(F.array_remove(kinds, kind)) for kind in secret_scan.PATTERNS}
    return found.select("doc_id", *[n.cast("long").alias(f"n_{kind}") for kind, n in counts.items()],
                        F.sha2(F.encode(secret_scan.span_list(F.col("base")), "UTF-8"), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("spans")).alias("spans"))


def bpe_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = bpe.decode_tokens(bpe.encode_texts(_table(spark, data_dir, "documents"), path), path)
    return tokens.select("doc_id", F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
                         F.sha2("token_ids", 256).alias("ids_sha256"),
                         F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def sharding_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into eight shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    dealt = sharding.shuffle_into_shards(rows)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.train_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out()))


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def decontamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontamination.find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def exact_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner and size of every document's group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def lexical_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")


def whitening_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings in steps of 1/64 on their first 16 whitened components, a row for each vector and component."""
    rows = whitening.usable_vectors(_table(spark, data_dir, "embeddings"), "embedding").select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("vector"))
    fitted = whitening.fit_whitening(rows)
    n = F.lit(fitted.n).cast("long")
    away = F.zip_with("vector", F.array(*map(F.lit, fitted.sums)), lambda x, total: F.try_subtract(F.try_multiply(n, x), total))
    squares = F.aggregate(away, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    share = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances])
    return (whitening.whiten(rows, fitted).select("vec_id", squares.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(share, "at").alias("explained"), F.lit(fitted.identity_error).alias("identity_error")))
