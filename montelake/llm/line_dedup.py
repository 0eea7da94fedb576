"""Removal of runs of lines that already stand earlier in the corpus, in DataFrame functions.

Line hashes are winnowed: of every ``window`` consecutive grams (``gram_lines`` lines each) the
one with the smallest hash becomes a fingerprint. Equal runs have equal fingerprints, at most
``window`` lines apart, so those of a repeated run cover all of it but up to ``window - 1`` lines at either end.
Fingerprints that occur more than once are therefore extended by as many lines both ways. Each of these pieces is
looked up by itself: a run goes whole even if its parts first stood in different places.

A passage can repeat as one or two long lines, so runs of up to ``gram_lines`` lines with at least
``run_words`` words are fingerprints too, every one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from montelake.llm.common import stored, texts_by_row

ROW = ["doc_id", "text_key"]
WORD = r"[^\x20\x09-\x0D]+"


def _lines(text: str = "text") -> Column:
    return F.split(F.col(text), "\n", -1)


def _upto(n: Column) -> Column:
    """0 to n - 1; empty for n below 1."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once and not for every element that a function in ``use`` visits."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _run(lines: Column, start: Column, n: int) -> Column:
    return F.struct(start.alias("line"), F.lit(n).alias("n_lines"), F.xxhash64(F.slice(lines, start + 1, F.lit(n))).alias("gram"))


def _fingerprints(lines: Column, gram_lines: int, window: int) -> Column:
    """Grams that are the minimum of a window over them, each with the runs ``around`` it."""
    def minima(grams: Column) -> Column:
        n = F.size(grams)
        last = F.greatest(n - window, F.lit(0))

        def picked(i: Column) -> Column:
            starts = F.sequence(F.least(F.greatest(i - window + 1, F.lit(0)), last), F.least(i, last))
            return F.exists(starts, lambda s: F.array_min(F.slice(grams, s + 1, F.lit(window))) == F.get(grams, i))

        return F.filter(_upto(n), picked)

    def around(i: Column) -> Column:
        runs = [F.when(fits, _run(lines, start, gram_lines + more)) for more in range(1, window)
                for start, fits in ((i - more, i >= more), (i, i + gram_lines + more <= F.size(lines)))]
        return F.array_compact(F.array(*runs)) if runs else F.array().cast("array<struct<line:int,n_lines:int,gram:bigint>>")

    grams = F.transform(_upto(F.size(lines) - gram_lines + 1), lambda i: F.xxhash64(F.slice(lines, i + 1, F.lit(gram_lines))))
    return F.transform(_once(grams, minima), lambda i: F.struct(_run(lines, i, gram_lines).alias("run"), around(i).alias("around")))


def _wordy_runs(lines: Column, words: Column, gram_lines: int, run_words: int) -> Column:
    """Every run of up to ``gram_lines`` lines that has ``run_words`` words or more."""
    def of(n: int) -> Column:
        starts = F.filter(_upto(F.size(lines) - n + 1),
                          lambda i: sum((F.get(words, i + k) for k in range(1, n)), F.get(words, i)) >= run_words)
        return F.transform(starts, lambda i: _run(lines, i, n))

    return F.concat(*[of(n) for n in range(1, gram_lines + 1)])


def _repeated(runs: DataFrame) -> DataFrame:
    """The ``runs`` whose gram occurs more than once, and whether one is ``later`` than the first; in a row the two must not overlap."""
    first = (runs.groupBy("gram").agg(F.min(F.struct(*ROW, "line")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("gram", "first"))
    same_row = F.expr("first.doc_id = doc_id AND first.text_key = text_key")
    later = F.when(same_row, F.expr("line >= first.line + n_lines")).otherwise(
        F.expr("struct(doc_id, text_key) > struct(first.doc_id, first.text_key)"))
    return runs.join(first, "gram").withColumn("later", later).drop("first")


def remove_repeated_lines(docs: DataFrame, gram_lines: int = 3, window: int = 2, run_words: int = 50) -> DataFrame:
    """All rows and columns, with ``text`` less its later repeated runs, and ``n_lines_removed``.

    Every repeated run of at least ``gram_lines + window - 1`` lines or ``run_words`` words
    goes whole, others down to ``gram_lines`` lines if a fingerprint falls on them; one or two short
    lines that repeat stay. The first place in the order of ``doc_id``, then line, keeps its
    lines, so one copy of each line remains. ``window`` is at most ``gram_lines``.
    A text of which nothing is left becomes empty. Rows without ``doc_id`` and null texts stay
    as they are; rows that repeat another one's id and text are treated alike.
    """
    if window > gram_lines:
        raise ValueError("fingerprints cover a run only if the window is no longer than a gram")
    rows = texts_by_row(docs.where("doc_id IS NOT NULL"))
    hashes = F.transform(_lines(), lambda x: F.xxhash64(x))
    counts = F.transform(_lines(), lambda x: F.regexp_count(x, F.lit(WORD)))
    fingerprints = rows.select(*ROW, F.inline(_once(hashes, lambda lines: _fingerprints(lines, gram_lines, window))))
    wordy = rows.where(F.length("text") >= 2 * run_words - 1).select(*ROW, F.inline(_once(
        F.struct(hashes.alias("lines"), counts.alias("words")), lambda x: _wordy_runs(x["lines"], x["words"], gram_lines, run_words))))
    found = stored(_repeated(fingerprints.select(*ROW, "run.*", "around")))
    runs = found.select(*ROW, F.inline("around")).union(wordy)
    later = found.where("later").select(*ROW, "line", "n_lines").union(_repeated(runs).where("later").select(*ROW, "line", "n_lines"))
    removed = (later.select(*ROW, F.explode(F.expr("sequence(line, line + n_lines - 1)")).alias("line"))
               .groupBy(*ROW).agg(F.collect_set("line").alias("lines")))
    return _without(docs, removed)


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without the listed line numbers of each row."""
    found = removed.select(F.struct(*ROW).alias("_removed_row"), F.col("lines").alias("_removed_lines"))
    row = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    kept = F.array_except(_upto(F.size(_lines())), F.col("_removed_lines"))
    text = F.array_join(_once(_lines(), lambda lines: F.transform(kept, lambda i: F.get(lines, i))), "\n")
    joined = docs.join(found, row == F.col("_removed_row"), "left")
    return joined.select(*[F.when(F.col("_removed_lines").isNull(), F.col("text")).otherwise(text).alias("text")
                           if c == "text" else docs[c] for c in docs.columns],
                         F.coalesce(F.size("_removed_lines"), F.lit(0)).alias("n_lines_removed"))
