"""Training text for preference learning from pairs of conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURNS = "array<struct<turn:bigint,role:string,text:string>>"


def _render(turn: Column) -> Column:
    """``<|role|>``, the text and ``<|end|>`` on lines of their own; markers in a text are broken up."""
    plain = [F.regexp_replace(F.coalesce(x, F.lit("")), r"<\|", "< |") for x in (turn["role"], turn["text"])]
    return F.concat(F.lit("<|"), plain[0], F.lit("|>\n"), plain[1], F.lit("\n<|end|>\n"))


def _completion(turns: Column, trained_role: str) -> Column:
    """Rendered ``text`` and the ``trained`` places in it; everything else is masked."""
    def step(state: Column, turn: Column) -> Column:
        text = _render(turn)
        start = F.length(state["text"]) + F.length(F.substring_index(text, "\n", 1)) + 1
        end = F.length(state["text"]) + F.length(text)
        span = F.array(F.struct(start.cast("int").alias("start"), end.cast("int").alias("end")))
        return F.struct(F.concat(state["text"], text).alias("text"),
                        F.when(turn["role"] == trained_role, F.concat(state["trained"], span))
                        .otherwise(state["trained"]).alias("trained"))
    start = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<start:int,end:int>>").alias("trained"))
    return F.aggregate(turns, start, step)


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``pair_id``: ``prompt``, ``prompt_turns``, ``chosen``, ``rejected``.

    ``turns`` has pair_id, side (chosen or rejected), turn, role and text. The longest run of
    first turns that both sides share (same role and text) is rendered once as the prompt. The
    rest of each side is a completion: its ``text``, and as ``trained`` the character places
    of the turns of ``trained_role`` with their end marker. The loss leaves out all else.

    Null roles and texts count as empty. Turns with the same number follow by role, then text.
    Rows that repeat another are one turn. A pair with equal sides has empty completions, and a
    missing side is an empty conversation. Other columns are ignored.
    """
    rows = turns.select("pair_id", "side", F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                                                    F.coalesce("text", F.lit("")).alias("text")).alias("what")).distinct()
    pairs = rows.groupBy("pair_id").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("side") == side, F.col("what")))).cast(_TURNS).alias(side)
        for side in ("chosen", "rejected")])
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    differs = F.filter(F.sequence(F.lit(0), shorter), lambda i: (i == shorter) | ~(
        F.struct(F.get("chosen", i)["role"], F.get("chosen", i)["text"])
        == F.struct(F.get("rejected", i)["role"], F.get("rejected", i)["text"])))
    pairs = pairs.withColumn("prompt_turns", F.array_min(differs))
    shared = F.slice("chosen", F.lit(1), F.col("prompt_turns"))
    rest = [_completion(F.slice(side, F.col("prompt_turns") + 1, F.size(side)), trained_role).alias(side)
            for side in ("chosen", "rejected")]
    return pairs.select("pair_id", F.array_join(F.transform(shared, _render), "").alias("prompt"), "prompt_turns", *rest)
