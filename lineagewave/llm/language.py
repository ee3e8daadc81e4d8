"""Language identification by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. The vector of an n-gram binds
(multiplies) its letters' vectors, each permuted by the letter's place, and a
text's profile bundles (adds) the vectors of all its n-grams. Languages have
prototypes made the same way from all their labelled texts; a text gets the
language whose prototype has the largest cosine with its profile.

How large that cosine should be depends on the text's length, and is learnt
from labelled texts, each compared with the prototype of all others.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagewave.llm.texts import row_key, slices, unused_name
from lineagewave.session import map_arrow

DIMENSIONS = 1024
SEED = 7
#: Codes of letters: 0 is the space between words, 1 to 26 are a to z, all others share the rest.
CODES = 64
UNDETERMINED = "und"
#: Below this cosine a text is no closer to a language than random vectors are to each other.
MIN_SCORE = 0.05
#: Some labels are wrong, so the least score goes by the cosine that all but this share of the texts reach.
MISLABELLED = 0.05
#: A text needs this share of that cosine, so that passages in other languages, code or keys may be part of it.
NEEDED = 0.5


@cache
def _letter_codes() -> np.ndarray:
    """The code of every Unicode character, zero for those that are no letters."""
    codes = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(sys.maxunicode + 1):
        if chr(point).isalpha():
            codes[point] = 27 + point % (CODES - 27)
    codes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return codes


@cache
def _bound_letters() -> tuple[np.ndarray, np.ndarray]:
    """Vectors of all pairs of a first and second letter, and of the third."""
    letters = np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), (CODES, DIMENSIONS))
    second, third = np.roll(letters, 1, axis=1), np.roll(letters, 2, axis=1)
    return (letters[:, None, :] * second[None, :, :]).reshape(CODES * CODES, DIMENSIONS), third


def trigrams(text: str | None) -> np.ndarray:
    """The letter trigrams of a whole text as numbers; empty if it has no letter.

    Characters between letters count as one space, as do both ends.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    codes = _letter_codes()[points]
    if not codes.any():
        return np.empty(0, np.int64)
    codes = np.concatenate([[0], codes, [0]]).astype(np.int64)
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    return (codes[:-2] * CODES + codes[1:-1]) * CODES + codes[2:]


def profile(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bundle distinct trigrams, each as often as it occurs."""
    pairs, third = _bound_letters()
    total = np.zeros(DIMENSIONS, np.float64)
    for lo in range(0, len(grams), 4096):
        g = grams[lo : lo + 4096]
        bound = pairs[g // CODES] * third[g % CODES]
        total += counts[lo : lo + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total


def _bundles(labelled: DataFrame, text_col: str, lang_col: str) -> dict[str, np.ndarray]:
    """Bundle all texts of each language, long and short ones alike.

    Rows without a language or without letters teach nothing. Each task sends
    one vector for each language it meets, so what reaches the driver is one
    vector for each language.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(CODES**3))
        for part in slices(batches):
            for text, lang in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                found = trigrams(text)
                counts[lang] += np.bincount(found, minlength=CODES**3) / max(1, len(found))
        for lang, seen in counts.items():
            grams = np.flatnonzero(seen)
            if len(grams):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)), pa.array(profile(grams, seen[grams]))],
                    ["lang", "place", "value"],
                )

    rows = labelled.where(labelled[lang_col].isNotNull()).select(text_col, F.col(lang_col).cast("string"))
    sums = map_arrow(rows, run, "lang string, place bigint, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    found: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
    for row in sums.collect():
        found[row.lang][row.place] = row.value
    return {lang: found[lang] for lang in sorted(found)}


def _units(bundles: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {lang: bundle / max(np.linalg.norm(bundle), 1e-12) for lang, bundle in bundles.items()}


def prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The bundle of all texts of each language as a unit vector."""
    return _units(_bundles(labelled, text_col, lang_col))


def learn(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> tuple[dict[str, np.ndarray], dict[str, list[float]]]:
    """Prototypes, and the least scores of texts in each language by their length.

    The ``k``-th least score is for texts with ``2**k`` distinct trigrams and
    more. It is 0 for texts so short that those in the language score no
    better than chance. All texts count, and copies of one count once. A
    language with a single text has no least scores.
    """
    bundles = _bundles(labelled, text_col, lang_col)
    if not bundles:
        return {}, {}

    def reached(text: str | None, bundle: np.ndarray) -> list[float]:
        """The scores of a text's beginnings, each with twice the distinct trigrams of the one before."""
        grams = trigrams(text)
        firsts = np.sort(np.unique(grams, return_index=True)[1])
        pieces, so_far, start = [], np.zeros(DIMENSIONS), 0
        for end in [*(firsts[2**k - 1] + 1 for k in range(len(firsts).bit_length())), len(grams)]:
            so_far = so_far + profile(*np.unique(grams[start:end], return_counts=True))
            pieces.append(so_far)
            start = end
        others = bundle - so_far / max(1, len(grams))
        size = np.linalg.norm(others)
        if size < 1e-6 * np.linalg.norm(bundle):
            return []
        return [float(others @ piece / max(size * np.linalg.norm(piece), 1e-12)) for piece in pieces[:-1]]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            scores = [reached(text, bundles[lang]) if lang in bundles else [] for lang, text in zip(*(c.to_pylist() for c in part.columns[:2]))]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(scores, pa.list_(pa.float64()))], ["lang", "copy", "scores"])

    rows = labelled.where(labelled[lang_col].isNotNull()).select(F.col(lang_col).cast("string").alias("lang"), text_col, F.xxhash64(text_col).alias("copy"))
    texts = map_arrow(rows, run, "lang string, copy bigint, scores array<double>").groupBy("lang", "copy").agg(F.first("scores").alias("scores"))
    by_length = texts.select("lang", F.posexplode("scores").alias("k", "score")).groupBy("lang", "k")
    least: dict[str, list[float]] = defaultdict(list)
    for row in by_length.agg(F.percentile_approx("score", MISLABELLED).alias("score")).orderBy("lang", "k").collect():
        needed = NEEDED * row.score
        least[row.lang].append(needed if needed >= MIN_SCORE else 0.0)
    return _units(bundles), dict(least)


def identify(
    docs: DataFrame, known: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``(row_key, <id_col>, lang_pred, score, n_trigrams)`` for every row.

    ``score`` is the cosine with the chosen prototype, at least 0 and at most
    1, and ``n_trigrams`` the number of distinct trigrams. A text that is null, empty or without letters gets ``und`` and score 0,
    as does every text if no language is known. Equal cosines go to the first
    language by name.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = [*known]
    vectors = np.array([known[n] for n in names], np.float32).reshape(-1, DIMENSIONS)

    def one(text: str | None) -> tuple[str, float, int]:
        found = trigrams(text)
        if not len(found) or not names:
            return UNDETERMINED, 0.0, 0
        grams, counts = np.unique(found, return_counts=True)
        bundle = profile(grams, counts)
        cosines = vectors @ bundle / max(np.linalg.norm(bundle), 1e-12)
        best = int(cosines.argmax())
        return names[best], float(min(1.0, max(0.0, cosines[best]))), len(grams)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [one(t) for t in part.column(2).to_pylist()]
            columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*part.columns[:2], *columns], ["row_key", id_col, "lang_pred", "score", "n_trigrams"])

    rows = docs.select(row_key(docs, id_col, text_col).alias("row_key"), docs[id_col], docs[text_col])
    return map_arrow(rows, run, f"row_key bigint, `{id_col}` {kind}, lang_pred string, score double, n_trigrams bigint")


def drop_unidentified(
    docs: DataFrame,
    known: dict[str, np.ndarray],
    least: dict[str, list[float]] | None = None,
    min_score: float = MIN_SCORE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that are in one of the known languages.

    A row goes if its language is undetermined or its score is below the least
    one for its language and length, as ``learn`` returns them; ``min_score``
    is for languages without. Returns the columns of ``docs``.
    """
    key = unused_name(docs, "row_key")
    needed = F.lit(min_score)
    for lang, scores in (least or {}).items():
        step = F.least(F.floor(F.log2("n_trigrams")).cast("int"), F.lit(len(scores) - 1))
        needed = F.when(F.col("lang_pred") == lang, F.array(*map(F.lit, scores))[step]).otherwise(needed)
    unclear = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < needed)
    rejected = identify(docs, known, id_col, text_col).where(unclear).select(F.col("row_key").alias(key)).distinct()
    return docs.withColumn(key, row_key(docs, id_col, text_col)).join(rejected, key, "left_anti").drop(key)
