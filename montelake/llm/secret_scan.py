"""Secrets in texts: fixed patterns, and a character model that tells random strings from names.

All steps are DataFrame functions. Places count characters (code points); ends are exclusive.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pattern, group that is measured, and the shortest length that counts, by kind in order.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Strings that the character model judges.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SPAN = "struct<start:int,end:int,kind:string,value:string>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _earlier(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of counts, all values before it combined; 0 where there are none.

    Every step of a fold copies what it has gathered, so the array is folded in about as many
    parts as each has values, and so are the totals of the parts.
    """
    def fold(part: Column) -> Column:
        return F.aggregate(part, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))

    def in_parts(values: Column) -> Column:
        n = F.greatest(F.size(values), F.lit(1))
        width = F.ceil(F.sqrt(n)).cast("int")
        return F.transform(F.sequence(F.lit(1), n, width), lambda i: fold(F.slice(values, i, width)))

    def joined(parts: Column) -> Column:
        totals = F.slice(fold(F.transform(parts, lambda x: F.element_at(x, -1))), F.lit(1), F.size(parts))
        return F.flatten(F.zip_with(parts, totals, lambda part, total: F.transform(
            F.slice(part, F.lit(1), F.size(part) - 1), lambda x: combine(total, x))))

    return _bound(_bound(values, in_parts), joined)


def _spans(text: Column, kind: str, pattern: str, group: int, shortest: int) -> Column:
    """Leftmost matches that don't overlap, with their places, from the text between them."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    between = F.transform(F.split(text, pattern, -1), F.length)
    parts = F.filter(F.arrays_zip(between.alias("before"), F.transform(whole, F.length).alias("length"), value.alias("value")),
                     lambda x: x["length"].isNotNull())

    def place(part: Column, at: Column) -> Column:
        start = at + part["before"]
        return F.struct(start.alias("start"), (start + part["length"]).alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"))

    spans = _bound(parts, lambda p: F.zip_with(p, _earlier(F.transform(p, lambda x: x["before"] + x["length"]), operator.add), place))
    # most texts have no match, which one search tells
    return F.when(F.regexp_like(text, F.lit(pattern)), F.filter(spans, lambda s: F.length(s["value"]) >= shortest)).otherwise(
        F.array().cast(f"array<{_SPAN}>"))


def _marked(candidates: Column, base: Column) -> Column:
    """Each candidate as ``span``, and whether it overlaps a span of ``base`` as ``secret``.

    It does if, of the base spans that start before its end, the one that reaches furthest ends after its start.
    """
    nothing = F.lit(None).cast(_SPAN)
    places = F.concat(
        F.transform(candidates, lambda s: F.struct(s["end"].alias("at"), F.lit(0).alias("reach"), s.alias("span"))),
        F.transform(base, lambda s: F.struct(s["start"].alias("at"), s["end"].alias("reach"), nothing.alias("span"))))
    marked = _bound(F.array_sort(places), lambda p: F.zip_with(
        p, _earlier(F.transform(p, lambda x: x["reach"]), F.greatest),
        lambda x, reach: F.struct(x["span"].alias("span"), (reach > x["span"]["start"]).alias("secret"))))
    return F.filter(marked, lambda x: x["span"].isNotNull())


def find_pattern_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` spans of the fixed patterns, and other long strings as ``candidates`` (span, secret)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.concat(*[_spans(text, kind, *rule) for kind, rule in PATTERNS.items()]).alias("base"),
                        _spans(text, "random", CANDIDATE, 0, 20).alias("candidates"))
    return found.select("doc_id", "base", _marked(F.col("candidates"), F.col("base")).alias("candidates"))


def _pairs(value: Column) -> Column:
    """All pairs of neighbouring characters, those at even places first."""
    return F.concat(*[F.regexp_extract_all(F.substring(value, first, 2 ** 31 - 1), F.lit(".."), F.lit(0)) for first in (1, 2)])


def character_model(found: DataFrame, smoothing: float = 0.5, backing: float = 200) -> list[float]:
    """Log-likelihood ratio, random string against ordinary name, of each next character.

    The samples are labelled by the fixed patterns: long strings within a base secret are random,
    all others ordinary. Pairs seen less than about ``backing`` times lean on single characters, so a
    secret that hides among the ordinary strings does not vouch for itself. Only the counts of character pairs reach the driver; the alphabet bounds
    them. Without samples of both kinds every ratio is 0.
    """
    strings = found.select(F.explode("candidates").alias("found")).select("found.secret", F.explode(_pairs(F.col("found.span.value"))).alias("pair"))
    counts = {True: Counter(), False: Counter()}
    for secret, pair, n in strings.groupBy("secret", "pair").count().collect():
        counts[secret][pair] = n
    if not counts[True] or not counts[False]:
        return [0.0] * len(_SYMBOLS) ** 2

    def log_shares(pairs: Counter) -> dict[str, float]:
        second, first = Counter(), Counter()
        for pair, n in pairs.items():
            first[pair[0]] += n
            second[pair[1]] += n
        total = sum(second.values()) + smoothing * len(_SYMBOLS)
        return {a + b: math.log((pairs[a + b] + backing * (second[b] + smoothing) / total) / (first[a] + backing))
                for a in _SYMBOLS for b in _SYMBOLS}

    random, ordinary = log_shares(counts[True]), log_shares(counts[False])
    return [random[pair] - ordinary[pair] for pair in random]


def find_secrets(docs: DataFrame, ratio_per_character: float = 0.1) -> DataFrame:
    """``doc_id`` and all secret ``spans`` (start, end, kind, value) in order of their start.

    ``base`` holds those of the fixed patterns alone. Kind ``random`` marks further long strings
    whose log-likelihood ratio exceeds ``ratio_per_character`` times their length. Null and
    empty texts have none; repeated rows are scanned alike; other columns are ignored. Texts are
    read twice, for the model and for the spans, as no found value is written anywhere in between.
    """
    found = find_pattern_secrets(docs)
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in character_model(found))), ",").cast("array<double>")

    def ratio(value: Column) -> Column:
        def place(pair: Column, i: int) -> Column:
            return F.instr(F.lit(_SYMBOLS), F.substring(pair, i, 1)) - 1
        return F.aggregate(_pairs(value), F.lit(0.0),
                           lambda total, pair: total + F.get(ratios, place(pair, 1) * len(_SYMBOLS) + place(pair, 2)))

    more = F.transform(F.filter("candidates", lambda x: ~x["secret"] & (
        ratio(x["span"]["value"]) > F.length(x["span"]["value"]) * ratio_per_character)), lambda x: x["span"])
    return found.select("doc_id", _in_order(F.col("base")).alias("base"), _in_order(F.concat("base", more)).alias("spans"))


def _in_order(spans: Column) -> Column:
    """By start, then kind in the order of the patterns, ``random`` last."""
    order = F.array(*[F.lit(k) for k in [*PATTERNS, "random"]])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"),
                                                  s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
