"""From raw documents to training tokens: five filters and steps, each over all that the last one kept.

``STAGES`` lists them in order. Each takes (spark, docs, data_dir) and returns a DataFrame; all but
the last return the columns of ``docs``. ``run`` stores every stage as Parquet under the
session's shared folder and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from montelake.llm import bpe, decontamination, line_dedup, near_dedup, queries, toxicity
from montelake.workspace import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier finds more likely toxic than not go."""
    # under numbers, as a column of the input may have the name of the score
    numbered = docs.toDF(*[c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)])
    scored = toxicity.score_toxicity(numbered, queries.toxicity_model(spark, docs, data_dir))
    return scored.where("toxicity < 0.5").drop("toxicity").toDF(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Later repeats of line runs go, and documents of which nothing is left."""
    cut = line_dedup.remove_repeated_lines(docs).where("n_lines_removed = 0 OR text <> ''")
    n_chars = F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).alias("n_chars")
    return cut.select(*[n_chars if c == "n_chars" else c for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays: shingles of five words, similarity 0.8."""
    return near_dedup.keep_first_of_group(docs, shingle_words=5, similarity=0.8)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed token ids of every document, and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.decode_tokens(bpe.encode_texts(docs, path), path)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
