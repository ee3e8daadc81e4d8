"""Score documents for toxicity by weak supervision.

Many voters each say something about a text: lexicons of insults, patterns of
writing, words that labelled toxic texts favour, and the labels themselves,
which are voters too, as they err. A generative model with the true class
hidden estimates how often each voter speaks for either class, from where the
voters agree. Voters that speak together more often than the class explains
share one voice. The class probabilities that the model infers train a linear
classifier of words, which then scores every document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lineagewave.llm.texts import Remembered, row_key, slices, words
from lineagewave.session import cut, map_arrow

BUCKETS = 1 << 18
#: The classifier learns from at most so many labelled texts of each class.
MAX_EXAMPLES = 5_000
#: Words that become voters, and words that the classifier weighs.
WORD_VOTERS, FEATURES = 100, 3_000
MIN_TEXTS = 4
#: Log ratio of a word's shares in both classes, in units of its chance deviation, to be more than noise.
MIN_ASSOCIATION = 5.0
SEED = 3
_MARKS = "\"'`.,;:!?()[]{}<>*_“”‘’«»¿¡…#$%&|"

#: Insults and contempt in English, by what they attack.
LEXICONS = {
    "intelligence": "idiot idiots idiotic moron morons moronic stupid dumb imbecile fool fools dimwit brainless",
    "worth": "worthless pathetic loser losers useless trash garbage scum vermin filth nobody failure",
    "disgust": "disgusting revolting vile gross repulsive sickening nasty filthy",
    "ridicule": "clown clowns joke laughable ridiculous buffoon freak weirdo creep",
    "hostility": "hate kill die shut hell damn despise destroy",
}


def _bucket(word: bytes) -> int:
    text = word.decode()
    return xxh3_64_intdigest((text.strip(_MARKS) or text).lower().encode()) % BUCKETS


_BUCKETS = Remembered(_bucket)
_LEXICON_BUCKETS = [frozenset(_bucket(w.encode()) for w in found.split()) for found in LEXICONS.values()]


def word_buckets(text: str | None) -> np.ndarray:
    """The distinct buckets of a text's words, lower-cased and without marks around them."""
    return np.array(sorted(set(map(_BUCKETS.__getitem__, words(text)))), np.int64)


def pattern_votes(text: str) -> list[bool]:
    """Shouting, repeated exclamation marks, and insults addressed to the reader."""
    low = text.lower()
    return [text.isupper(), "!!" in text, any(p in low for p in ("you are a ", "you're a ", "you people", "shut up"))]


def fit_label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance of the positive class for each row of ``votes``: 1 for it, -1 against, 0 silent.

    Expectation maximisation from ``start``, a first guess of the classes.
    How much more often a voter speaks for, speaks against or is silent in one
    class than in the other is its evidence. That is divided by the number of voters that it follows: those
    whose votes correlate with its own within the classes.
    """
    said = [votes == 1, votes == -1, votes == 0]
    chance = np.clip(start.astype(np.float64), 0.05, 0.95)
    for _ in range(rounds):
        weights = np.stack([1 - chance, chance])
        totals = weights.sum(axis=1, keepdims=True)
        rates = [(weights @ s + 0.1) / (totals + 0.3) for s in said]
        rest = votes - weights.T @ (rates[0] - rates[1])
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        together = (rest.T @ rest) / np.outer(spread, spread)
        voice = 1 / np.maximum(1, np.where(together > 0.3, together, 0).sum(axis=0))
        voice[0] = 1
        evidence = sum(s @ (voice * np.log(r[1] / r[0])) for s, r in zip(said, rates))
        new = 1 / (1 + np.exp(-np.clip(evidence + np.log(totals[1] / totals[0]), -30, 30)))
        moved, chance = np.abs(new - chance).max(), new
        if moved < 1e-4:
            break
    return chance


def fit_linear(present: np.ndarray, target: np.ndarray, rounds: int = 300, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient steps."""
    n, width = present.shape
    weights, bias, pace = np.zeros(width, np.float32), 0.0, np.zeros(width + 1)
    step = 4.0 / (np.mean((present**2).sum(axis=1)) + 1)
    for _ in range(rounds):
        error = (1 / (1 + np.exp(-np.clip(present @ weights + bias, -30, 30))) - target).astype(np.float32)
        slope = np.append(error @ present / n + penalty * weights, error.mean())
        pace = 0.9 * pace - step * slope
        weights += pace[:-1].astype(np.float32)
        bias += pace[-1]
    return weights, bias


def fit_scale(sums: np.ndarray, target: np.ndarray, share: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift that turn sums into log odds, by Newton steps on weighted rows."""
    slope, shift = 1.0, 0.0
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(slope * sums + shift, -30, 30)))
        columns = np.stack([sums, np.ones_like(sums)])
        # The added terms keep the slope finite where a threshold parts the classes.
        gap = columns @ (share * (chance - target)) + [0.1 * (slope - 1), 0.1 * shift]
        curve = (columns * (share * chance * (1 - chance))) @ columns.T + 0.1 * np.eye(2)
        slope, shift = np.array([slope, shift]) - np.clip(np.linalg.solve(curve, gap), -1, 1)
    return float(slope), float(shift)


@dataclass
class ToxicityModel:
    #: One weight for each bucket of words.
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total = float(self.weights[word_buckets(text)].sum()) + self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Train on the documents that ``labels`` names, with labels 0 or 1.

    Distinct texts are chosen by hash, at most ``MAX_EXAMPLES`` of each class;
    of these, the numbers of their words reach the driver. Labels are joined
    to hashes of the texts, so no text is shuffled. If a class has no text, the
    model gives every text the other one, or class 0 if there are no labels.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column(0).to_pylist()
            columns = [
                pa.array([word_buckets(t) for t in texts], pa.list_(pa.int64())),
                pa.array([pattern_votes(t or "") for t in texts], pa.list_(pa.bool_())),
                part.column(1),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["buckets", "patterns", "label"])

    hashed = docs.select(docs[id_col].alias("id"), F.xxhash64(F.lit(SEED), docs[text_col]).alias("key"), docs[text_col].alias("text"))
    wanted = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).where("label in (0, 1)")
    keyed = cut(hashed.select("id", "key").join(wanted, "id").groupBy("key").agg(F.max("label").alias("label"), F.min("id").alias("id")))
    sizes = {r.label: r["count"] for r in keyed.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 30.0 if 1 in sizes else -30.0)
    by_class = [keyed.where(f"label = {c}").orderBy("key").limit(MAX_EXAMPLES) for c in (1, 0)]
    chosen = F.broadcast(cut(by_class[0].unionByName(by_class[1])))  # at most 2 * MAX_EXAMPLES rows
    texts = hashed.join(chosen, ["id", "key"]).dropDuplicates(["key"]).select("text", "label")
    examples = map_arrow(texts, run, "buckets array<bigint>, patterns array<boolean>, label int").collect()
    return fit_model([np.array(r.buckets, np.int64) for r in examples], np.array([r.patterns for r in examples]), np.array([r.label for r in examples]), sizes)


def fit_model(found: list[np.ndarray], patterns: np.ndarray, labels: np.ndarray, sizes: dict[int, int]) -> ToxicityModel:
    """Combine the votes on the examples and train the classifier on the outcome."""
    toxic = labels == 1
    counts = [np.bincount(np.concatenate([np.empty(0, np.int64), *(f for f, t in zip(found, toxic) if t == c)]), minlength=BUCKETS) for c in (False, True)]
    shares = [(c + 0.5) / (n + 1) for c, n in zip(counts, (len(toxic) - toxic.sum(), toxic.sum()))]
    association = np.log(shares[1] / shares[0]) * np.sqrt(counts[0] + counts[1])
    association[counts[0] + counts[1] < MIN_TEXTS] = 0
    strongest = np.argsort(-np.abs(association), kind="stable")[:FEATURES]
    features = np.sort(strongest[np.abs(association[strongest]) >= MIN_ASSOCIATION])
    place = np.full(BUCKETS, -1)
    place[features] = np.arange(len(features))
    present = np.zeros((len(found), len(features)), np.float32)
    for row, buckets in enumerate(found):
        at = place[buckets]
        present[row, at[at >= 0]] = 1
    voters = np.argsort(-association[features], kind="stable")[:WORD_VOTERS]
    lexicons = np.array([[not lexicon.isdisjoint(f.tolist()) for lexicon in _LEXICON_BUCKETS] for f in found])
    voters = voters[association[features][voters] > 0]
    votes = np.column_stack([2 * labels - 1, lexicons, patterns, present[:, voters]]).astype(np.float64)
    chance = fit_label_model(votes, labels)
    weights = np.zeros(BUCKETS, np.float32)
    coefficients, bias = fit_linear(present, chance)
    # The examples hold the classes in other shares than the labelled texts do.
    share = np.where(toxic, sizes[1] / toxic.sum(), sizes[0] / (~toxic).sum())
    slope, shift = fit_scale(present @ coefficients + bias, chance, share / share.mean())
    weights[features], bias = slope * coefficients, slope * bias + shift
    return ToxicityModel(weights, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the id, ``score`` (0 to 1) and ``row_key`` of every row.

    Null and empty texts get the score of a text without a known word.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            scores = [model.score(t) for t in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(scores, pa.float64())], ["row_key", id_col, "score"])

    rows = docs.select(row_key(docs, id_col, text_col).alias("row_key"), docs[id_col], docs[text_col])
    return map_arrow(rows, run, f"row_key bigint, `{id_col}` {kind}, score double")
