"""A toxicity classifier trained by weak supervision.

Voters are single rules: a word, or a word beginning, that occurs in a text at all or often.
Labelled texts pick the rules. A generative model then estimates how accurate each rule and the
annotator are, and which rules agree beyond chance; those that repeat each other share one
weight. Its posterior labels train a linear classifier over all
rules, which scores every text in one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from montelake.llm.common import Batches, map_batches, stored
from montelake.llm.words import Words, mix, split_words

PREFIX_BYTES = (4, 5, 6, 7, 8)
#: A rule of the second kind holds for a text of n words with at least 1 + n * OFTEN occurrences.
OFTEN = 0.008
#: First guess of how often an annotator marks toxic and other texts as toxic.
ANNOTATOR = (0.9, 0.02)
_OFTEN_KEY = np.uint64(0x5851F42D4C957F2D)


def _units(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each word and word beginning."""
    text = words.text_of_word
    parts = [(np.arange(len(words.hashes)), words.hashes), *map(words.prefixes, PREFIX_BYTES)]
    return np.concatenate([text[w] for w, _ in parts]), np.concatenate([h for _, h in parts])


def _rules(texts: np.ndarray, units: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and key of all rules that hold, each once."""
    order = np.lexsort((units, texts))
    texts, units = texts[order], units[order]
    new = np.ones(len(units), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (units[1:] != units[:-1])
    first = np.nonzero(new)[0]
    counts = np.diff(np.append(first, len(units)))
    texts, units = texts[first], units[first]
    often = counts >= 1 + OFTEN * n_words[texts]
    return np.concatenate([texts, texts[often]]), np.concatenate([units, mix(units[often] ^ _OFTEN_KEY)])


@dataclass
class ToxicityModel:
    """Rule keys in order, their weights, the score of a text for which none holds, and the words behind the rules."""

    rules: np.ndarray
    weights: np.ndarray
    intercept: float
    units: np.ndarray

    def holding(self, texts: pa.Array):
        """Row and place in ``rules`` of every rule that holds."""
        if not len(self.rules):
            return
        wanted = np.zeros(1 << 20, bool)
        wanted[self.units >> np.uint64(44)] = True
        for words in split_words(texts, lower=True):
            text, units = _units(words)
            some = wanted[units >> np.uint64(44)]
            text, rules = _rules(text[some], units[some], np.diff(words.offsets))
            place = np.minimum(np.searchsorted(self.rules, rules), len(self.rules) - 1)
            found = self.rules[place] == rules
            yield words.first_row + text[found], place[found]

    def scores(self, texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), self.intercept)
        for rows, places in self.holding(texts):
            np.add.at(total, rows, self.weights[places])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _count_rules(batches: Batches) -> Batches:
    """Rules of all texts of a batch with the number of toxic and other texts they hold for."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
        for words in split_words(batch.column("text"), lower=True):
            text, units = _units(words)
            every, counts = np.unique(units, return_counts=True)
            text, rules = _rules(text, units, np.diff(words.offsets))
            kind = toxic[words.first_row + text]
            names, place = np.unique(rules, return_inverse=True)
            # a rule's own unit is needed to find it in a text again
            often = mix(every ^ _OFTEN_KEY)
            unit = every[np.minimum(np.searchsorted(every, names), len(every) - 1)] if len(every) else every
            order = np.argsort(often)
            back = order[np.minimum(np.searchsorted(often[order], names), len(order) - 1)] if len(order) else order
            unit = np.where(unit == names, names, every[back]) if len(every) else every
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), pa.array(unit.view(np.int64)),
                 pa.array(np.bincount(place[kind], minlength=len(names))), pa.array(np.bincount(place[~kind], minlength=len(names)))],
                ["rule", "unit", "toxic", "other"])


def _label_model(votes: np.ndarray, on_toxic: np.ndarray, on_other: np.ndarray, share: float, rounds: int = 5) -> np.ndarray:
    """Posterior probability of each text to be toxic, given its votes (texts x voters).

    The given accuracies are the start. Votes that still agree once the label is accounted for
    count as one: a voter's evidence is divided by its squared correlations with all voters.
    The last voter is the annotator, who is not a rule and starts with full weight.
    """
    posterior = np.full(len(votes), share)
    independent = np.append(np.full(votes.shape[1] - 1, 1 / max(1, votes.shape[1] - 1) ** 0.5), 1)
    for _ in range(rounds):
        evidence = (votes @ (independent * np.log(on_toxic / on_other))
                    + (1 - votes) @ (independent * np.log((1 - on_toxic) / (1 - on_other))))
        posterior = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + evidence, -30, 30)))
        on_toxic = (posterior @ votes + 0.5) / (posterior.sum() + 1)
        on_other = ((1 - posterior) @ votes + 0.5) / ((1 - posterior).sum() + 1)
        rest = votes - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_other)
        rest /= np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        independent = 1 / np.maximum(1, ((rest.T @ rest) ** 2).sum(axis=1))
    return posterior


def _linear_classifier(x: np.ndarray, target: np.ndarray, decay: float = 1e-4, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient descent."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)
    target, decay = target.astype(np.float32), np.float32(decay)
    weights = momentum = np.zeros(x.shape[1], np.float32)
    vector, size = np.ones(x.shape[1], np.float32), 1.0
    for _ in range(10):
        vector = x.T @ (x @ vector)
        size = np.linalg.norm(vector)
        vector /= size
    rate = np.float32(1 / (size / len(x) / 4 + decay))
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ momentum, -30, 30))) - target
        slope = x.T @ error / np.float32(len(x))
        slope[:-1] += decay * momentum[:-1]
        after = momentum - rate * slope
        momentum = after + np.float32(step / (step + 3)) * (after - weights)
        weights = after
    return weights[:-1].astype(float), float(weights[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 4000, n_rules: int = 1000,
                   n_voters: int = 200) -> ToxicityModel:
    """Fit on at most ``per_label`` documents of each label of ``labels`` (doc_id, toxic).

    The ``n_rules`` rules that set the labels apart best are kept; the first ``n_voters`` of them vote.

    The sample is drawn by a hash of the id. Null labels and ids are ignored. Without both labels
    in the sample no rule is learned and every text gets the share of toxic labels.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
    counts = dict(known.groupBy("toxic").count().collect())
    share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    sample = known.limit(0)
    for label in (0, 1):
        sample = sample.union(known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id")).limit(per_label))
    texts = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                        .join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")))
    n = dict(texts.groupBy("toxic").count().collect())
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))), np.zeros(0, np.uint64))
    if len(n) < 2:
        return nothing
    found = map_batches(texts, _count_rules, "rule long, unit long, toxic long, other long")
    p1, p0 = F.col("toxic") / n[1], F.col("other") / n[0]
    p = (F.col("toxic") + F.col("other") + 1) / (n[0] + n[1] + 2)
    rules = (found.groupBy("rule", "unit").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .where("toxic >= 2").withColumn("strength", (p1 - p0) / F.sqrt(p * (1 - p)))
             .where("strength > 0").orderBy(F.desc("strength"), "rule").limit(n_rules).toPandas())
    if not len(rules):
        return nothing
    rules = rules.assign(rule=rules.rule.to_numpy().view(np.uint64)).sort_values("rule").drop_duplicates("rule")
    model = ToxicityModel(rules.rule.to_numpy(), np.zeros(len(rules)), 0.0, rules.unit.to_numpy().view(np.uint64))

    def votes(batches: Batches) -> Batches:
        for batch in batches:
            held = np.zeros((len(batch), len(model.rules)), bool)
            for rows, places in model.holding(batch.column("text")):
                held[rows, places] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.tobytes() for x in np.packbits(held, axis=1)], pa.binary()), batch.column("toxic")], ["votes", "toxic"])

    sampled_votes = map_batches(texts, votes, "votes binary, toxic int").toPandas()
    packed = np.frombuffer(b"".join(sampled_votes.votes), np.uint8).reshape(len(sampled_votes), -1)
    x = np.unpackbits(packed, axis=1)[:, :len(rules)].astype(np.float32)
    on_toxic, on_other = ((rules[kind].to_numpy() + 0.5) / (n[label] + 1) for kind, label in (("toxic", 1), ("other", 0)))
    sampled = n[1] / (n[0] + n[1])
    voters = np.argsort(-rules.strength.to_numpy(), kind="stable")[:n_voters]
    posterior = _label_model(np.column_stack([x[:, voters], sampled_votes.toxic]), np.append(on_toxic[voters], ANNOTATOR[0]),
                             np.append(on_other[voters], ANNOTATOR[1]), sampled)
    model.weights, intercept = _linear_classifier(x, posterior)
    model.intercept = intercept + float(np.log(share / (1 - share)) - np.log(sampled / (1 - sampled)))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All rows and columns with ``toxicity``, 0 to 1; a column of that name is replaced.

    Null and empty texts get the score of a text for which no rule holds. Labels, sources and ids are not read.
    """
    docs = docs.drop("toxicity")

    def run(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column("text")))],
                                             [*batch.schema.names, "toxicity"])

    return map_batches(docs, run, docs.withColumn("toxicity", F.lit(0.0)).schema)
