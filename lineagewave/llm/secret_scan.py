"""Find passwords, keys and tokens in documents.

Three rules find secrets by their form. A small character network then looks
at every other candidate, a long run of letters and digits, together with the
text around it. It learns from the findings of the rules and from generated
ones, half of them put into harmless surroundings, so that it also knows secrets
that stand alone, and works for small tables too. Its
scores are calibrated on findings that it did not see, and its threshold is
the highest that still recalls the wanted share of these.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagewave.llm.texts import row_key, slices
from lineagewave.session import cut, map_arrow

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_VALUE, MIN_ACCESS = 8, 16
KINDS = ("assign", "access", "hex", "model")

#: A run of characters that keys are written with; a candidate has letters and digits.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.-]{12,}={0,2}")
BEFORE, VALUE, AFTER = 16, 40, 8
#: Examples, about, from which one task learns between two rounds; all examples are dealt out to tasks.
PART_EXAMPLES = 20_000
ROUNDS, EPOCHS = 5, 4
#: Sums are counted in steps of this size to set the threshold.
SUM_STEP = 1 / 64
#: Generated examples of each kind that are added to those of the table.
GENERATED = 1500
MIN_RECALL = 0.99
#: Characters of generated secrets, and what stands between them and the words around.
SECRET_ALPHABETS = ("0123456789abcdef", string.digits + string.ascii_letters, string.digits + string.ascii_uppercase)
GAPS = (" ", " ", "\n", ": ", ' "', "(", " = ", "`")
CLASSES, REACH, FILTERS = 64, 5, 24
SEED = 5

Span = tuple[str, int, int]


def rule_spans(text: str) -> list[Span]:
    """What the rules find, as kind, start and end in code points, in that order."""
    spans = []
    low = text.lower()
    if any(hint in low for hint in ASSIGN_HINTS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str) -> list[tuple[int, int]]:
    found = (m for m in CANDIDATE.finditer(text) if re.search(r"\d", m[0]) and re.search(r"[A-Za-z]", m[0]))
    return [m.span() for m in found]


def views(text: str, start: int, end: int) -> list[str]:
    """A candidate with its surroundings, in pieces of fixed length that cover all of it.

    The last piece of a long candidate reaches back into the one before, so that no piece is only a short tail.
    """
    left = text[max(0, start - BEFORE) : start].rjust(BEFORE)
    right = text[end : end + AFTER].ljust(AFTER)
    return [left + text[at : min(end, at + VALUE)].ljust(VALUE) + right for at in (min(at, max(start, end - VALUE)) for at in range(start, end, VALUE))]


def _classes(found: list[str]) -> np.ndarray:
    """Characters of equally long strings as small numbers; the space is 0."""
    points = np.frombuffer("".join(found).encode("utf-32-le"), np.uint32).reshape(len(found), -1)
    ascii_code = np.clip(points, 32, 127) - 32
    return np.where(points < 128, np.where(ascii_code < CLASSES, ascii_code, ascii_code - 32), CLASSES - 1).astype(np.int64)


@dataclass
class Network:
    """Filters over runs of characters, the largest response of each, and a weighted sum of these."""

    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    #: Calibration of the sum, and the least chance that counts as a secret.
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def responses(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = classes.shape[1] - REACH + 1
        total = sum(self.filters[k][classes[:, k : k + places]] for k in range(REACH)) + self.offsets
        at = total.argmax(axis=1)
        return np.maximum(np.take_along_axis(total, at[:, None, :], axis=1)[:, 0], 0), at

    def sums(self, classes: np.ndarray) -> np.ndarray:
        parts = [self.responses(classes[i : i + 512])[0] @ self.weights for i in range(0, len(classes), 512)]
        return np.concatenate([*parts, np.empty(0)]) + self.bias

    def chances(self, classes: np.ndarray) -> np.ndarray:
        return _logistic(self.slope * self.sums(classes) + self.shift)

    def numbers(self) -> np.ndarray:
        return np.concatenate([self.filters.ravel(), self.offsets, self.weights, [self.bias]])

    @classmethod
    def of(cls, numbers: np.ndarray) -> Network:
        filters, offsets, weights, bias = np.split(numbers, np.cumsum([REACH * CLASSES * FILTERS, FILTERS, FILTERS]))
        return cls(filters.reshape(REACH, CLASSES, FILTERS), offsets, weights, float(bias[0]))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(net: Network, size: np.ndarray, classes: np.ndarray, is_secret: np.ndarray, seed: int, batch: int = 64, rate: float = 0.05) -> None:
    """Improve a network by ``EPOCHS`` passes over some examples; ``size`` sums the squares of all steps so far."""
    rng = np.random.default_rng(seed)
    order = np.arange(len(classes))
    seen = Network.of(size)
    columns = np.arange(FILTERS)
    for _ in range(EPOCHS):
        rng.shuffle(order)
        for lo in range(0, len(order), batch):
            own = order[lo : lo + batch]
            high, at = net.responses(classes[own])
            error = (_logistic(high @ net.weights + net.bias) - is_secret[own]) / len(own)
            back = error[:, None] * net.weights * (high > 0)
            steps = [np.zeros_like(net.filters), back.sum(axis=0), high.T @ error]
            for k in range(REACH):
                np.add.at(steps[0][k], (np.take_along_axis(classes[own], at + k, axis=1), np.broadcast_to(columns, at.shape)), back)
            for value, step, squares in zip((net.filters, net.offsets, net.weights), steps, (seen.filters, seen.offsets, seen.weights)):
                squares += step * step
                value -= rate * step / (np.sqrt(squares) + 1e-6)
            net.bias -= rate * float(error.sum())
    size[:] = seen.numbers()


def fit_network(examples: DataFrame) -> Network:
    """Train, calibrate and set the threshold on all ``examples`` (``seen, secret``).

    Examples are dealt out to parts by hash. In every round each part improves
    the same network with its own examples, and the next round starts from the
    mean. Every fifth example is held back for calibration and threshold.
    Half of all examples get the surroundings of a harmless one.
    """
    parts = max(1, round(examples.count() / PART_EXAMPLES))
    order = F.xxhash64("seen")
    dealt = examples.withColumns({"part": F.pmod(order, F.lit(parts)), "held": F.pmod(F.xxhash64(F.lit("held"), "seen"), F.lit(5)) == 4})
    dealt = cut(dealt)
    rng = np.random.default_rng(SEED)
    net = Network(rng.normal(0, 0.1, (REACH, CLASSES, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS))
    state = np.concatenate([net.numbers(), np.zeros(len(net.numbers()))])

    def improve(table: pa.Table) -> pa.Table:
        classes, is_secret = mixed_examples(table)
        net, size = Network.of(state[: len(state) // 2].copy()), state[len(state) // 2 :].copy()
        train(net, size, classes, is_secret, SEED + turn)
        values = len(classes) * np.concatenate([net.numbers(), size])
        return pa.table({"place": np.arange(len(values)), "value": values, "n": np.full(len(values), len(classes))})

    for turn in range(ROUNDS):
        improved = dealt.where("not held").groupBy("part").applyInArrow(improve, "place bigint, value double, n bigint")
        for row in improved.groupBy("place").agg((F.sum("value") / F.sum("n")).alias("mean")).collect():
            state[row.place] = row.mean
    net = Network.of(state[: len(state) // 2])

    def sums(table: pa.Table) -> pa.Table:
        classes, is_secret = mixed_examples(table)
        return pa.table({"step": np.floor(net.sums(classes) / SUM_STEP).astype(np.int64), "secret": is_secret})

    counts = dealt.where("held").groupBy("part").applyInArrow(sums, "step bigint, secret double").groupBy("step", "secret").count()
    found = np.array([tuple(row) for row in counts.orderBy("step", "secret").collect()], np.float64).reshape(-1, 3)
    calibrate(net, found[:, 0] * SUM_STEP, found[:, 1], found[:, 2])
    return net


def mixed_examples(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Examples as character classes, half of them put between what stands around harmless ones, and which are secret."""
    table = table.sort_by("seen")
    classes, is_secret = _classes(table["seen"].to_pylist()), np.array(table["secret"].to_pylist(), np.float64)
    rng = np.random.default_rng(SEED)
    swapped, harmless = np.flatnonzero(rng.random(len(classes)) < 0.5), np.flatnonzero(is_secret == 0)
    if len(harmless):
        others = classes[rng.choice(harmless, len(swapped))]
        classes[swapped, :BEFORE] = others[:, :BEFORE]
        classes[swapped, -AFTER:] = others[:, -AFTER:]
    return classes, is_secret


def calibrate(net: Network, sums: np.ndarray, is_secret: np.ndarray, counts: np.ndarray) -> None:
    """Fit slope and shift of the chances to counted sums, then the highest threshold with the wanted recall."""
    shares = counts / max(1, counts.sum())
    for _ in range(500):
        error = shares * (_logistic(net.slope * sums + net.shift) - is_secret)
        net.slope -= 0.1 * float(error @ sums)
        net.shift -= 0.1 * float(error.sum())
    secret = np.flatnonzero(is_secret > 0)
    if len(secret):
        missed = np.cumsum(counts[secret]) - counts[secret]
        least = secret[np.flatnonzero(missed <= (1 - MIN_RECALL) * counts[secret].sum())[-1]]
        net.threshold = float(_logistic(net.slope * sums[least] + net.shift))


def generated_examples(count: int = GENERATED) -> list[tuple[str, bool]]:
    """Made-up candidates in varied surroundings, as pieces with whether they are secret: ``count`` of each kind.

    Secrets are random characters. The others are what texts usually hold with
    letters and digits in one run: file names, addresses, versions and numbers.
    """
    rng = random.Random(SEED)

    def word() -> str:
        return "".join(rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))

    def words(least: int, most: int, by: str) -> str:
        return by.join(word() for _ in range(rng.randint(least, most)))

    def secret() -> str:
        return "".join(rng.choices(rng.choice(SECRET_ALPHABETS), k=rng.randint(16, 64)))

    def other() -> str:
        number, year = str(rng.randrange(10 ** rng.randint(1, 6))), str(rng.randint(1900, 2040))
        return rng.choice(
            [
                f"{words(1, 3, '/')}/{words(1, 3, '_')}{number}.{word()[:3]}",
                f"www.{word()}{number}.{word()[:3]}/{words(1, 4, '/')}",
                f"{words(1, 2, '.')}.{number}@{word()}{number[:1]}.{words(1, 2, '.')}",
                f"{words(2, 4, '-')}-{year}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
                f"{words(2, 3, '.')}.{rng.randint(0, 20)}.{number}",
                f"{words(2, 5, '_')}_{number}",
                f"{word().capitalize()}{word().capitalize()}{word().capitalize()}{number}",
            ]
        )

    found = []
    for i in range(2 * count):
        spans = []
        while not spans:
            value = secret() if i % 2 else other()
            text = words(2, 5, " ") + rng.choice(GAPS) + value + rng.choice(GAPS) + words(2, 5, " ")
            spans = candidates(text)
        found.append((rng.choice(views(text, *rng.choice(spans))), i % 2 == 1))
    return found


def learn_secrets(docs: DataFrame, text_col: str = "text") -> Network:
    """Train a network on the candidates of all texts, labelled by the rules, and on generated ones.

    Every distinct candidate counts, a long one with all its pieces.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            seen, secret = [], []
            for text in part.column(0).to_pylist():
                found = candidates(text) if text else []
                spans = rule_spans(text) if found else []
                for start, end in found:
                    pieces = views(text, start, end)
                    seen += pieces
                    secret += [any(a < end and start < b for _, a, b in spans)] * len(pieces)
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array(secret, pa.bool_())], ["seen", "secret"])

    found = map_arrow(docs.select(text_col), run, "seen string, secret boolean")
    generated = docs.sparkSession.createDataFrame(generated_examples(), "seen string, secret boolean")
    return fit_network(cut(found.distinct().unionByName(generated)))


def scan(text: str | None, net: Network | None) -> tuple[list[Span], list[Span]]:
    """The spans that the rules find, and all spans with those that only the network finds."""
    base = rule_spans(text) if text else []
    if not text or net is None:
        return base, base
    rest = [(a, b) for a, b in candidates(text) if not any(s < b and a < e for _, s, e in base)]
    pieces = [(span, view) for span in rest for view in views(text, *span)]
    if not pieces:
        return base, base
    chances = net.chances(_classes([view for _, view in pieces]))
    found = {span for (span, _), chance in zip(pieces, chances) if chance >= net.threshold}
    return base, in_order([*base, *(("model", *span) for span in found)])


def find_secrets(docs: DataFrame, net: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the id, ``base`` and ``spans`` of every row, and its ``row_key``.

    Both are arrays of ``(kind, start, end)`` in code points, ordered by start:
    ``base`` what the rules found, ``spans`` also what the network added. Null
    and empty texts have none. Repeated rows have equal results.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [scan(text, net) for text in part.column(2).to_pylist()]
            lists = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x[i]] for x in found], span) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*part.columns[:2], *lists], ["row_key", id_col, "base", "spans"])

    rows = docs.select(row_key(docs, id_col, text_col).alias("row_key"), docs[id_col], docs[text_col])
    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    return map_arrow(rows, run, f"row_key bigint, `{id_col}` {kind}, base {spans}, spans {spans}")
