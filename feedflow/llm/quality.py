"""Tell usable prose from junk without hand-made labels.

Simple labellers look at one trait of a text each and vote good, bad or
unsure. How far each can be trusted is estimated by expectation-maximisation
over all documents: it only needs the number of documents with each
combination of votes. The resulting posteriors are the labels on which a
hashed linear scorer is trained, which also weighs the characters that the
labellers do not look at. The scorer decides alone.

The scorer is trained on a sample of bounded size, chosen by a hash of the
text; the votes are counted over all documents. Null texts count as empty. An
empty text gets no votes and the score of the general share of good texts.
Rows are scored one by one, so repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, ByteType

from feedflow.llm.text_arrays import CAPITAL, SPACE, U64, WORD, TextBatch, batches, mix, strings

#: Trait, and the values up to which it speaks for a good text and from which for a bad one.
LABELLERS = {
    "signs per letter or digit": (0.12, 0.25),
    "doubled signs per word": (0.05, 0.2),
    "capitals per letter or digit": (0.2, 0.5),
    "words without letters or digits": (0.05, 0.15),
    "words equal to the one before": (0.05, 0.2),
    "words seen before": (0.5, 0.7),
    "characters in repeated lines": (0.35, 0.5),
    "characters per word": (9.0, 14.0),
}
GOOD, UNSURE, BAD, SILENT = 1, 0, -1, 2
#: Texts with fewer words get no votes: shares of a few words say nothing.
LEAST_WORDS = 8
BUCKETS = 4096
#: Steps in which a trait enters the scorer, between its two bounds and beyond.
STEPS = 8


def traits(batch: TextBatch) -> np.ndarray:
    """One row per text with the value of each labeller's trait, and its number of words in the last column."""
    count = len(batch.starts)
    space, word, capital = batch.of(SPACE), batch.of(WORD), batch.of(CAPITAL)
    space[batch.ends] = True
    sign = ~space & ~word

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags)))
        return sums[batch.ends] - sums[batch.starts]

    start, end, text = batch.runs(~space)
    words = np.maximum(1, np.bincount(text, minlength=count))
    hashes = batch.span_hash(start, end)
    word_sums = np.concatenate(([0], np.cumsum(word)))
    same = np.diff(text, prepend=-1) == 0
    repeated = same & (hashes == np.roll(hashes, 1))
    distinct = np.unique(mix(hashes + text.astype(U64)), return_index=True)[1]

    line_start, line_end, line_text = batch.runs(batch.codes != 10)
    lines = mix(batch.span_hash(line_start, line_end) + line_text.astype(U64))
    again = np.ones(len(lines), dtype=bool)
    again[np.unique(lines, return_index=True)[1]] = False
    length = np.maximum(1, batch.ends - batch.starts)
    letters = np.maximum(1, total(word))
    return np.column_stack((
        total(sign) / letters,
        total(sign & np.concatenate(([False], sign[:-1]))) / words,
        total(capital) / letters,
        np.bincount(text[word_sums[end] == word_sums[start]], minlength=count) / words,
        np.bincount(text[repeated], minlength=count) / words,
        1 - np.bincount(text[distinct], minlength=count) / words,
        np.bincount(line_text[again], (line_end - line_start)[again], minlength=count) / length,
        total(~space) / words,
        np.bincount(text, minlength=count),
    ))


def cast_votes(values: np.ndarray) -> np.ndarray:
    """Each labeller's vote on each text."""
    low, high = np.array(list(LABELLERS.values())).T
    votes = np.where(values[:, :-1] <= low, GOOD, np.where(values[:, :-1] >= high, BAD, UNSURE))
    return np.where(values[:, -1:] < LEAST_WORDS, SILENT, votes)


def estimate_posteriors(votes: np.ndarray, counts: np.ndarray, turns: int = 200) -> np.ndarray:
    """For each combination of votes, the probability of a good text.

    Each labeller has its own chance of every vote on good and on bad texts;
    these and the share of good texts are re-estimated in turn. A silent
    labeller says nothing either way. Counts start from one, so that no chance
    becomes zero.
    """
    good = 1 / (1 + np.exp(-(votes == GOOD).mean(axis=1) * 2 + (votes == BAD).sum(axis=1) * 2))
    chosen = np.stack([votes == v for v in (GOOD, UNSURE, BAD)], axis=2)
    for _ in range(turns):
        log_odds = np.log((counts * good).sum() + 1) - np.log((counts * (1 - good)).sum() + 1)
        for share, sign in ((good, 1), (1 - good, -1)):
            seen = np.einsum("p,plv->lv", counts * share, chosen) + 1
            log_odds = log_odds + sign * np.einsum("plv,lv->p", chosen, np.log(seen / seen.sum(axis=1, keepdims=True)))
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good


def hashed_characters(batch: TextBatch) -> np.ndarray:
    """The bucket of the three characters that start at each place."""
    codes = np.append(batch.codes, (0, 0)).astype(U64)
    return (mix(codes[:-2] | codes[1:-1] << U64(21) | codes[2:] << U64(42)) % U64(BUCKETS)).astype(np.int64)


def trait_steps(values: np.ndarray) -> np.ndarray:
    """Each trait as a column in the scorer's second part."""
    low, high = np.array(list(LABELLERS.values())).T
    step = np.clip(1 + (values[:, :-1] - low) / (high - low) * (STEPS - 2), 0, STEPS - 1).astype(np.int64)
    return step + np.arange(len(LABELLERS)) * STEPS


def features(batch: TextBatch) -> np.ndarray:
    """The texts as dense rows: shares of the hashed characters, then the steps of the traits."""
    count = len(batch.starts)
    owner = np.repeat(np.arange(count), batch.ends - batch.starts + 1)
    grams = np.bincount(owner * BUCKETS + hashed_characters(batch), minlength=count * BUCKETS).reshape(count, BUCKETS)
    steps = np.zeros((count, len(LABELLERS) * STEPS))
    np.put_along_axis(steps, trait_steps(traits(batch)), 1, axis=1)
    return np.column_stack((grams / grams.sum(axis=1, keepdims=True), steps)).astype(np.float32)


def train_scorer(rows: np.ndarray, good: np.ndarray, turns: int = 200, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model for soft labels, by gradient steps with a running scale per weight; the last is the constant."""
    scale = np.ones(rows.shape[1] + 1, dtype=np.float32)
    scale[:BUCKETS] = 30  # shares of single character groups are small
    rows = np.column_stack((rows, np.ones(len(rows), np.float32))) * scale
    weights, slope, square = (np.zeros(rows.shape[1], np.float32) for _ in range(3))
    for turn in range(1, turns + 1):
        error = 1 / (1 + np.exp(-rows @ weights)) - good
        gradient = error.astype(np.float32) @ rows / len(rows) + decay * weights
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= rate * slope / (1 - 0.9**turn) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return weights * scale


def score_texts(texts: Iterable[str], weights: np.ndarray) -> np.ndarray:
    """The probability that each text is good."""
    scores = []
    for run in batches(texts):
        batch = TextBatch(run)
        sums = np.concatenate(([0], np.cumsum(weights[:BUCKETS][hashed_characters(batch)])))
        grams = (sums[batch.ends + 1] - sums[batch.starts]) / (batch.ends - batch.starts + 1)
        scores.append(grams + weights[BUCKETS + trait_steps(traits(batch))].sum(axis=1) + weights[-1])
    return 1 / (1 + np.exp(-np.clip(np.concatenate(scores), -30, 30))) if scores else np.empty(0)


@F.arrow_udf(ArrayType(ByteType()))
def votes_of(texts: pa.Array) -> pa.Array:
    rows = [cast_votes(traits(TextBatch(run))) for run in batches(strings(texts))]
    return pa.array(list(np.concatenate(rows).astype(np.int8)) if rows else [], pa.list_(pa.int8()))


@F.arrow_udf(BinaryType())
def features_of(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for text in strings(texts) for row in features(TextBatch([text]))], pa.binary())


def fit_quality(docs: DataFrame, text_col: str = "text", sample: int = 2_000) -> np.ndarray:
    """The scorer's weights, from the votes on all documents and about `sample` documents to train on."""
    voted = docs.select(votes_of(text_col).alias("votes")).groupBy("votes").count().toPandas()  # at most 3**8 + 1 rows
    if voted.empty:
        return np.zeros(BUCKETS + len(LABELLERS) * STEPS + 1, np.float32)
    votes = np.stack(voted["votes"])
    good = dict(zip(map(bytes, votes.astype(np.int8)), estimate_posteriors(votes, voted["count"].to_numpy())))
    share = min(1.0, sample / voted["count"].sum())
    chosen = docs.where(F.pmod(F.xxhash64(text_col), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    # A text with many copies would fill the sample, so each text enters once.
    rows = chosen.select(text_col).distinct().limit(2 * sample).select(
        votes_of(text_col).alias("votes"), features_of(text_col).alias("features")
    ).toPandas()
    if rows.empty:
        return np.zeros(BUCKETS + len(LABELLERS) * STEPS + 1, np.float32)
    labels = np.array([good[bytes(np.asarray(v, dtype=np.int8))] for v in rows["votes"]])
    return train_scorer(np.stack([np.frombuffer(f, np.float32) for f in rows["features"]]), labels)


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """`docs` with `quality`, the probability of usable prose; a column of that name is replaced."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(strings(texts), weights), pa.float64())

    return docs.withColumn("quality", F.arrow_udf(score, "double")(F.col(text_col)))
