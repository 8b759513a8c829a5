"""Toxicity scores by weak supervision.

1. *Terms.*  On a bounded sample of labelled documents, words and word stems
   that toxic documents hold far more often than others become lexicon terms,
   beside a short list of insults.
2. *Voters.*  Terms are dealt into many small lexicons; each votes "toxic" on a
   document that holds one of its terms.  Pattern voters look at how many
   different terms there are, also in proportion to the text's length.
3. *Label model.*  How often each combination of votes occurs in the whole
   corpus is counted.  A generative model with two classes explains the counts:
   expectation maximisation estimates each voter's rate in either class, and
   voters that agree more than their classes explain (correlated ones) share
   their weight.  It gives every combination a probability of being toxic.
4. *Classifier.*  A linear classifier on the single terms, their number and
   the text's length learns these probabilities from a bounded sample and
   scores every document.
5. *Calibration.*  The classifier inherits the label model's caution about texts
   with a single term.  Its scores are therefore mapped, in rising steps, to the
   share of toxic documents among the labelled ones of step 1 with such scores.

Scores use nothing but the text.  Missing and empty texts have no terms and
get the score of a text without any.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditshare.llm.text import whole_text
from creditshare.plans.session import materialize

#: Insults that count whatever the labels say.
INSULTS = ("idiot", "moron", "scum", "loser", "stupid", "pathetic", "worthless", "disgusting", "trash", "clown", "bastard", "imbecile")
STEM = 6
#: Labelled documents that terms are learned from, and documents that the classifier is fitted on, at most.
LABELLED_ROWS = 30_000
FITTED_ROWS = 30_000
#: Terms: their number, how much more often toxic documents hold one than others, and the least evidence
#: (toxic documents that hold it, times the logarithm of that ratio), which keeps chance finds out.
TERMS = 400
LEAST_RATIO = 12.0
LEAST_EVIDENCE = 12.0
LEXICONS = 10
#: Pattern voters: at least so many different terms, and at least so many for each thousand words.
DISTINCT_VOTES = (2, 3)
DENSITY_VOTES = (4, 10)
THRESHOLD = 0.7
#: With so many labelled toxic documents, calibration moves scores halfway.
SURE_LABELS = 20
_LETTERS = re.compile(r"[^\W\d_]+")


def text_words(text: str) -> list[str]:
    return _LETTERS.findall(text.lower())


def with_stems(words: set[str]) -> set[str]:
    """The words and their stems, which end in a hyphen."""
    return words | {f"{word[:STEM]}-" for word in words if len(word) >= STEM}


def learn_terms(labelled: DataFrame) -> list[str]:
    """Terms from rows of ``_text`` and ``_toxic`` (0 or 1)."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, toxic in zip(batch.column("_text"), batch.column("_toxic")):
                for term in with_stems(set(text_words(text.as_py()))):
                    counts.setdefault(term, [0, 0])[toxic.as_py()] += 1
            columns = [pa.array(list(counts), pa.string()), *[pa.array([c[k] for c in counts.values()], pa.int64()) for k in (0, 1)]]
            yield pa.RecordBatch.from_arrays(columns, names=["term", "clean", "toxic"])

    totals = labelled.groupBy("_toxic").count().collect()
    rows = {r["_toxic"]: r["count"] for r in totals}
    ratio = (F.col("toxic") + 0.1) / (rows.get(1, 0) + 1) / ((F.col("clean") + 0.5) / (rows.get(0, 0) + 1))
    best = (
        labelled.mapInArrow(emit, "term string, clean long, toxic long")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumn("ratio", ratio)
        .withColumn("evidence", F.col("toxic") * F.log("ratio"))
        .filter((F.col("ratio") >= LEAST_RATIO) & (F.col("evidence") >= LEAST_EVIDENCE))
        .orderBy(F.desc("evidence"), "term")
        .limit(TERMS)
        .collect()
    )
    return list(dict.fromkeys([*INSULTS, *(r["term"] for r in best)]))


def find_terms(texts: DataFrame, terms: list[str]) -> DataFrame:
    """``_id``, ``votes`` (a bit per voter), ``found`` (numbers of the terms) and ``n_words``.

    A word counts once: as its own term, or else as its stem's.
    """
    numbers = {term: k for k, term in enumerate(terms)}
    stems = {term[:-1]: k for term, k in numbers.items() if term.endswith("-")}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("_text"):
                words = text_words(text.as_py())
                n_words = len(words)
                found = sorted(numbers.get(w, stems.get(w[:STEM])) for w in set(words) if w in numbers or w[:STEM] in stems)
                votes = sum(1 << k for k in {number % LEXICONS for number in found})
                patterns = [len(found) >= n for n in DISTINCT_VOTES] + [1000 * len(found) >= n * max(n_words, 50) for n in DENSITY_VOTES]
                rows.append((votes | sum(hit << (LEXICONS + k) for k, hit in enumerate(patterns)), found, n_words))
            votes, found, n_words = zip(*rows) if rows else ((), (), ())
            columns = [batch.column("_id"), pa.array(votes, pa.int32()), pa.array(found, pa.list_(pa.int32())), pa.array(n_words, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["_id", "votes", "found", "n_words"])

    id_type = texts.schema["_id"].dataType.simpleString()
    return texts.select("_id", "_text").mapInArrow(search, f"_id {id_type}, votes int, found array<int>, n_words long")


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, known: np.ndarray | None = None, prior: float = 0.1, steps: int = 200
) -> np.ndarray:
    """The probability of being toxic for each row of ``votes`` (0 or 1 per voter), which occurs ``counts`` times.

    ``known`` counts labelled documents per row, not toxic and toxic ones.
    Together they weigh as much as the corpus, and so tell which class is which.
    """
    known = np.zeros((len(votes), 2)) if known is None else known * (counts.sum() / max(known.sum(), 1))
    n_votes = votes.sum(axis=1)
    toxic = np.where(n_votes >= 3, 0.95, np.where(n_votes == 0, 0.005, prior))
    for _ in range(steps):
        weights = np.column_stack([counts * (1 - toxic), counts * toxic]) + known
        totals = weights.sum(axis=0)
        rates = (weights.T @ votes + 0.5) / (totals[:, None] + 1.0)
        prior = float(np.clip(totals[1] / max(totals.sum(), 1), 1e-4, 0.5))
        excess = np.zeros((votes.shape[1],) * 2)
        for rate, weight in zip(rates, weights.T):
            apart = (votes - rate) / np.sqrt(np.maximum(rate * (1 - rate), 1e-6))
            excess += (apart * weight[:, None]).T @ apart / max(totals.sum(), 1)
        share = 1 / (1 + np.clip(excess, 0, 1).sum(axis=1) - np.clip(np.diag(excess), 0, 1))
        voted, abstained = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        odds = np.log(prior / (1 - prior)) + (votes * share) @ voted + ((1 - votes) * share) @ abstained
        before, toxic = toxic, 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(toxic - before).max(initial=0) < 1e-6:
            break
    return toxic


def features(found: list, n_words: np.ndarray, n_terms: int) -> np.ndarray:
    """Per document: a constant, the text's length, the number of terms, and a place for each term."""
    table = np.zeros((len(found), 4 + n_terms), np.float32)
    number = np.array([len(f) for f in found], np.float32)
    table[:, 0], table[:, 1] = 1, np.log1p(n_words) / 5
    table[:, 2], table[:, 3] = np.minimum(number, 8) / 4, number > 0
    rows = np.repeat(np.arange(len(found)), number.astype(np.int64))
    if len(rows):
        table[rows, 4 + np.concatenate([np.asarray(f, np.int64) for f in found])] = 1
    return table


def fit_classifier(table: np.ndarray, target: np.ndarray, steps: int = 400, penalty: np.float32 = np.float32(1e-3)) -> np.ndarray:
    """Weights of a logistic regression on probabilities, by accelerated gradient descent."""
    weights = ahead = np.zeros(table.shape[1], np.float32)
    target = target.astype(np.float32)
    rate = np.float32(4.0 / max(1e-9, float(np.einsum("ij,ij->i", table, table).mean()))) if len(table) else np.float32(0)
    free = np.arange(len(weights), dtype=np.float32) > 0  # the constant isn't held back
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(table @ ahead, -30, 30))) - target
        moved = ahead - rate * (table.T @ error / np.float32(max(1, len(target))) + penalty * ahead * free)
        weights, ahead = moved, moved + np.float32(step / (step + 3)) * (moved - weights)
    return weights


def rising_means(values: np.ndarray) -> np.ndarray:
    """The closest never falling sequence: neighbours that fall are replaced by their mean."""
    means, sizes = [], []
    for value in values.tolist():
        means.append(value)
        sizes.append(1)
        while len(means) > 1 and means[-2] >= means[-1]:
            mean, size = means.pop(), sizes.pop()
            means[-1] = (means[-1] * sizes[-1] + mean * size) / (sizes[-1] + size)
            sizes[-1] += size
    return np.repeat(means, sizes) if means else np.array([])


def fit_calibration(scores: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores from 0 to 1 and what they are mapped to; values between them are interpolated.

    With few toxic documents among the labelled ones, scores stay near what they were.
    """
    order = np.argsort(scores, kind="stable")
    shares, first, count = np.unique(rising_means(toxic[order].astype(float)), return_index=True, return_counts=True)
    ends = scores[order][np.column_stack([first, first + count - 1]).ravel()]  # of each step
    trust = toxic.sum() / (toxic.sum() + SURE_LABELS)
    at = np.r_[0.0, ends, 1.0]
    return at, trust * np.r_[0.0, np.repeat(shares, 2), 1.0] + (1 - trust) * at


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """One row per document: id, ``score`` from 0 to 1 and ``predicted``; ``labels`` holds the ids to learn from."""
    texts = docs.select(F.col(id_col).alias("_id"), whole_text(F.col(text_col)).alias("_text"))
    sample = (
        labels.filter(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("_labelled"), F.col(label_col).cast("int").alias("_toxic"))
        .orderBy(F.xxhash64("_labelled"), "_labelled").limit(LABELLED_ROWS)
    )
    labelled = texts.join(F.broadcast(sample), texts["_id"] == sample["_labelled"]).select("_text", "_toxic")
    terms = learn_terms(labelled)
    rows = materialize(find_terms(texts, terms))
    combinations = rows.groupBy("votes").count().orderBy("votes").collect()
    masks = np.array([r["votes"] for r in combinations], np.int64)
    voters = LEXICONS + len(DISTINCT_VOTES) + len(DENSITY_VOTES)
    votes = (masks[:, None] >> np.arange(voters) & 1).astype(float)
    known = np.zeros((len(masks), 2))
    judged = rows.join(F.broadcast(sample), rows["_id"] == sample["_labelled"])
    for r in judged.groupBy("votes", "_toxic").count().collect():
        known[np.searchsorted(masks, r["votes"]), min(r["_toxic"], 1)] = r["count"]
    posterior = fit_label_model(votes, np.array([r["count"] for r in combinations], float), known)
    chosen = rows.orderBy(F.xxhash64("_id"), "_id").limit(FITTED_ROWS).select("votes", "found", "n_words").toPandas()
    table = features(list(chosen["found"]), chosen["n_words"].to_numpy(np.float64), len(terms))
    weights = fit_classifier(table, posterior[np.searchsorted(masks, chosen["votes"].to_numpy(np.int64))])

    def classify(found: list, n_words: np.ndarray) -> np.ndarray:
        parts = [slice(k, k + 2000) for k in range(0, len(found), 2000)]
        odds = [features(found[part], n_words[part], len(terms)) @ weights for part in parts]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([*odds, np.zeros(0)]), -30, 30)))

    proven = judged.select("found", "n_words", "_toxic").toPandas()
    at, mapped = fit_calibration(classify(list(proven["found"]), proven["n_words"].to_numpy(np.float64)), proven["_toxic"].to_numpy() > 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.interp(classify(batch.column("found").to_pylist(), np.asarray(batch.column("n_words"), np.float64)), at, mapped)
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(scores)], names=["_id", "score"])

    scored = rows.select("_id", "found", "n_words").mapInArrow(score, f"_id {rows.schema['_id'].dataType.simpleString()}, score double")
    return scored.select(F.col("_id").alias(id_col), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
