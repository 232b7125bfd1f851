"""Find toxic passages with a linear-chain conditional random field.

Only documents are labelled, so tokens get their labels from them: a word of a
toxic document is toxic if it, or a stem of it, is common in toxic documents
and all but missing from clean ones. On these tokens a two-state chain is
trained, whose states are clean and toxic and whose features are the hashes of
a word and of its first letters. Forward-backward gives every word its
probability of being toxic. Their expected number, calibrated on the labelled
documents, is the document's score, and likely words are returned as spans.

The model is trained on a bounded sample of labelled documents. Null texts
count as empty and, like texts without words, get the score of a document with
no toxic word. Rows are scored one by one, so repeated rows score alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.llm.text_arrays import U64, WORD, TextBatch, batches, strings

#: Letters of the stems that are features besides the whole word.
STEMS = (3, 4, 5, 6)
BUCKETS = 1 << 18
#: A feature marks toxic words if it is in this share of toxic documents, and this many times rarer in clean ones.
LEAST_SHARE, LEAST_RATIO = 0.02, 20
#: Characters scored together: many texts share each turn of the chain's loops.
SCORED_CHARS = 1 << 21


@dataclass
class Tokens:
    """Words in time order: first words of all texts, then second ones, texts with more words first."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    features: np.ndarray
    #: Number of texts that have a first, second, ... word.
    active: np.ndarray

    @property
    def previous(self) -> np.ndarray:
        """The place of each word's predecessor; first words have none, and name themselves."""
        gap = np.concatenate((self.active[:1] * 0, self.active[:-1]))
        return np.arange(len(self.text)) - np.repeat(gap, self.active)


def tokens_of(batch: TextBatch) -> Tokens:
    start, end, text = batch.runs(batch.of(WORD))
    sizes = np.bincount(text, minlength=len(batch.starts))
    place = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[text]
    rank = np.empty(len(sizes), dtype=np.int64)
    rank[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes))
    order = np.argsort(place * len(sizes) + rank[text], kind="stable")
    start, end, text = start[order], end[order], text[order]
    stems = [np.where(end - start >= n, batch.span_hash(start, np.minimum(start + n, end)) + U64(n), U64(0)) for n in STEMS]
    features = np.column_stack((batch.span_hash(start, end), *stems)) % U64(BUCKETS)
    return Tokens(start, end, text, features.astype(np.int32), np.bincount(place[order]))


@dataclass
class ChainModel:
    """Weights of the hashed features for the toxic state, and of the four steps between states (from clean, from toxic)."""

    weights: np.ndarray
    steps: np.ndarray
    #: Slope and constant that turn the log of the expected number of toxic words into a document's log-odds.
    calibration: tuple[float, float] = (1.0, 0.0)

    def marginals(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, and the expected number of each step between states.

        The chain has two states, so forward and backward messages are ratios:
        how much likelier toxic is than clean, given all words up to here or
        all words after. Each turn of the loops moves all texts on by one word.
        """
        own = np.exp(np.clip(self.weights[tokens.features].sum(axis=1), -30, 30))
        (cc, ct), (tc, tt) = np.exp(self.steps)
        forward, backward = own.copy(), np.ones(len(own))
        last = np.cumsum(tokens.active).tolist()
        turns = list(zip([0, *last], last[:-1], last[1:]))  # the previous turn's start, this turn's start and end
        for before, low, high in turns:
            sofar = forward[before : before + high - low]
            forward[low:high] *= (ct + tt * sofar) / (cc + tc * sofar)
        for before, low, high in reversed(turns):
            after = own[low:high] * backward[low:high]
            backward[before : before + high - low] = (tc + tt * after) / (cc + ct * after)
        later = np.arange(tokens.active[:1].sum(), len(own))
        earlier = tokens.previous[later]
        after = own[later] * backward[later]
        joint = np.stack((np.full(len(later), cc), ct * after, tc * forward[earlier], tt * forward[earlier] * after))
        return 1 - 1 / (1 + forward * backward), (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)

    def score(self, tokens: Tokens, texts: int, toxic: np.ndarray) -> np.ndarray:
        """Document scores from the marginals; a word below one half hardly counts, so long clean texts stay clean."""
        amount = np.bincount(tokens.text, toxic**2, minlength=texts)
        slope, constant = self.calibration
        return 1 / (1 + np.exp(-(slope * np.log(amount + 1e-3) + constant)))


def label_tokens(tokens: Tokens, toxic_text: np.ndarray) -> np.ndarray:
    """Whether each word is toxic, from the labels of the texts."""
    pairs = np.unique(tokens.text[:, None] * BUCKETS + tokens.features)
    text, feature = pairs // BUCKETS, pairs % BUCKETS
    toxic = np.bincount(feature[toxic_text[text]], minlength=BUCKETS) / max(1, toxic_text.sum())
    clean = (np.bincount(feature[~toxic_text[text]], minlength=BUCKETS) + 0.5) / max(1, (~toxic_text).sum())
    marks = (toxic >= LEAST_SHARE) & (toxic >= LEAST_RATIO * clean)
    return marks[tokens.features].any(axis=1) & toxic_text[tokens.text]


def train_chain(texts: list[str], toxic: np.ndarray, turns: int = 40, rate: float = 0.3, decay: float = 1e-6) -> ChainModel:
    """Fit the chain by its likelihood on the token labels, then calibrate the document score on the text labels."""
    toxic = np.asarray(toxic, dtype=bool)
    model = ChainModel(np.zeros(BUCKETS), np.array([[1.0, -1.0], [0.0, 0.0]]))
    if not len(texts) or toxic.all() or not toxic.any():
        return model
    tokens = tokens_of(TextBatch(texts, fold_case=True))
    if not len(tokens.text):
        return model
    state = label_tokens(tokens, toxic).astype(np.int64)
    later = np.arange(tokens.active[0], len(state))
    seen = np.bincount(2 * state[tokens.previous[later]] + state[later], minlength=4).reshape(2, 2)
    used, place = np.unique(tokens.features, return_inverse=True)
    place = place.astype(np.int32).reshape(tokens.features.shape)
    values = np.zeros(len(used) + 4)
    values[-4:] = model.steps.ravel()
    slope, square = np.zeros(len(values)), np.zeros(len(values))
    for turn in range(1, turns + 1):
        model.weights[used], model.steps = values[:-4], values[-4:].reshape(2, 2)
        chance, expected = model.marginals(tokens)
        pull = np.bincount(place.ravel(), np.repeat(state - chance, place.shape[1]), minlength=len(used))
        gradient = np.concatenate((pull, (seen - expected).ravel())) / len(state) - decay * values
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values += rate * slope / (1 - 0.9**turn) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-9)
    model.weights[used], model.steps = values[:-4], values[-4:].reshape(2, 2)
    chance, _ = model.marginals(tokens)
    model.calibration = calibrate(np.log(np.bincount(tokens.text, chance**2, minlength=len(texts)) + 1e-3), toxic)
    return model


def calibrate(signal: np.ndarray, toxic: np.ndarray, decay: float = 0.5) -> tuple[float, float]:
    """Slope and constant of a logistic curve, by Newton steps; the decay keeps it finite when the classes part cleanly."""
    rows = np.column_stack((signal, np.ones(len(signal))))
    values = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-rows @ values))
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + decay * np.eye(2)
        values += np.linalg.solve(curve, rows.T @ (toxic - chance) - decay * values)
    return float(values[0]), float(values[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 800, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ChainModel:
    """Train on up to `per_class` toxic and as many clean documents, chosen by a hash of their id."""
    known = labels.where(F.col(id_col).isNotNull()).select(id_col, F.col(label_col).alias("_toxic"))
    chosen = [known.where(F.col("_toxic") == value).orderBy(F.xxhash64(id_col), id_col).limit(per_class) for value in (0, 1)]
    # At most 2 * per_class rows, so the join can send them to every task.
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen[0].unionByName(chosen[1])), id_col)
    sample = rows.select(F.coalesce(text_col, F.lit("")), "_toxic").orderBy(F.xxhash64(id_col), id_col).limit(2 * per_class).collect()
    return train_chain([r[0] for r in sample], np.array([r[1] for r in sample]))


def score_toxicity(docs: DataFrame, model: ChainModel, text_col: str = "text", likely: float = 0.5) -> DataFrame:
    """`docs` with `toxicity` (0 to 1) and `toxic_spans`, the (start, end) of words that are likely toxic.

    Columns of those names are replaced.
    """

    def score(texts: pa.Array) -> pa.Array:
        scores, counts, starts, ends = [], [], [], []
        for run in batches(strings(texts), SCORED_CHARS):
            tokens = tokens_of(TextBatch(run, fold_case=True))
            toxic, _ = model.marginals(tokens)
            scores.append(model.score(tokens, len(run), toxic))
            found = np.flatnonzero(toxic >= likely)
            found = found[np.argsort(tokens.start[found])]
            offset = np.concatenate(([0], np.cumsum([len(t) + 1 for t in run])))[tokens.text[found]]
            counts.append(np.bincount(tokens.text[found], minlength=len(run)))
            starts.append(tokens.start[found] - offset)
            ends.append(tokens.end[found] - offset)
        join = lambda parts: np.concatenate(parts) if parts else np.empty(0)
        offsets = np.concatenate(([0], np.cumsum(join(counts)))).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(join(x).astype(np.int32)) for x in (starts, ends)], names=["start", "end"])
        return pa.StructArray.from_arrays([pa.array(join(scores)), pa.ListArray.from_arrays(pa.array(offsets), spans)], names=["score", "spans"])

    judged = F.arrow_udf(score, "struct<score: double, spans: array<struct<start: int, end: int>>>")(F.col(text_col))
    return docs.withColumns({"toxicity": judged["score"], "toxic_spans": judged["spans"]})
