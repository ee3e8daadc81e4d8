"""Find benchmark questions in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units become typed
placeholders, other words are lower-cased. Windows of template words are
joined by hash. A document holds a benchmark item if it has most of the
item's windows and if the values in the placeholders correspond: each value
of the item stands for one value of the document. A document may hold an item
several times with different values, so each occurrence is also judged alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lineagewave.llm.texts import Remembered, row_key, signed, slices, unused_name, window_hashes, words
from lineagewave.session import cut, map_arrow

WINDOW_WORDS = 5
#: Windows with fewer ordinary words say too little about a text.
MIN_LITERALS = 2
MIN_SHARE = 0.8
MIN_AGREEMENT = 0.8
#: Longer or shorter values may shift the words of an occurrence by this share of the item's length.
MAX_DRIFT = 0.2
#: Size of the bitmap that screens document windows, whatever the benchmark's size.
SCREEN_BITS = 1 << 22

#: Units of measure and currency that stand for one another in a question.
UNITS = frozenset(
    "mm cm km inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer "
    "kilometers mg kg gram grams kilogram kilograms ounce ounces pound pounds ton tons litre litres liter liters ml "
    "gallon gallons second seconds minute minutes hour hours day days week weeks month months year years cent cents "
    "dollar dollars euro euros usd eur gbp percent degree degrees".split()
)
_NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*%?")
_MARKS = "\"'`.,;:!?()[]{}<>*_“”‘’«»¿¡…"
_LITERAL, _NUMBER_SLOT, _UNIT_SLOT, _CAPITAL = 0, 1, 2, 4
_ENDS_SENTENCE = 8


def _word_kind(word: bytes) -> tuple[int, int]:
    """Code of a word's lower-cased core, and what the word may stand for."""
    text = word.decode()
    core = text.strip(_MARKS) or text
    low = core.lower()
    kind = _NUMBER_SLOT if _NUMBER.fullmatch(core) else _UNIT_SLOT if low in UNITS else _CAPITAL if core[0].isupper() else _LITERAL
    ends = _ENDS_SENTENCE if text.rstrip("\"')”’»")[-1:] in tuple(".!?:") else 0
    return xxh3_64_intdigest(low.encode()), kind | ends


_KINDS = Remembered(_word_kind)
_PLACEHOLDERS = np.array([xxh3_64_intdigest(x) for x in (b"\0number", b"\0unit", b"\0name")], np.uint64)


def template(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template codes of a text's words, the codes of the words, and which are placeholders.

    A capitalised word is a name unless it begins a sentence.
    """
    found = list(map(_KINDS.__getitem__, words(text)))
    values = np.fromiter((x[0] for x in found), np.uint64, len(found))
    kinds = np.fromiter((x[1] for x in found), np.uint8, len(found))
    begins = np.concatenate([[True], (kinds[:-1] & _ENDS_SENTENCE) > 0])[: len(found)]
    slots = [(kinds & _NUMBER_SLOT) > 0, (kinds & _UNIT_SLOT) > 0, ((kinds & _CAPITAL) > 0) & ~begins]
    codes = np.select(slots, _PLACEHOLDERS, values)
    return codes, values, np.any(slots, axis=0) if len(found) else np.zeros(0, bool)


def template_windows(rows: DataFrame, screen: np.ndarray | None = None, size: int = WINDOW_WORDS) -> DataFrame:
    """``(key, id, window, place, slots)`` of every window of the texts in ``(key, id, text)``.

    ``place`` is the position of the window's first word, and ``slots`` holds
    the codes of the values in the window's placeholders.
    With ``screen``, a bitmap of hashes modulo its size, only windows that it
    contains are returned.
    """
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            at, hashes, places, slots = [], [], [], []
            for row, text in enumerate(part.column(2).to_pylist()):
                codes, values, is_slot = template(text)
                found = window_hashes(codes, size)
                if not len(found):
                    continue
                literals = size - np.convolve(is_slot, np.ones(size, np.int64), "valid")
                good = literals >= MIN_LITERALS
                if screen is not None:
                    place = found % np.uint64(SCREEN_BITS)
                    good &= (screen[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
                starts = np.flatnonzero(good)
                for start in starts.tolist():
                    inside = slice(start, start + size)
                    at.append(row)
                    slots.append(values[inside][is_slot[inside]].view(np.int64).tolist())
                hashes.append(found[good])
                places.append(starts)
            if at:
                taken = part.select([0, 1]).take(pa.array(at))
                found = [signed(np.concatenate(hashes)), pa.array(np.concatenate(places)), pa.array(slots, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*taken.columns, *found], ["key", "id", "window", "place", "slots"])

    return map_arrow(rows.select("key", "id", "text"), run, f"key bigint, id {kind}, window bigint, place bigint, slots array<bigint>")


def _screen(windows: DataFrame) -> np.ndarray:
    """Bitmap of the windows' hashes; at most ``SCREEN_BITS`` numbers reach the driver."""
    # SCREEN_BITS is a power of two, so the remainder of the signed hash is that of the unsigned one.
    places = windows.select(F.pmod("window", F.lit(SCREEN_BITS)).cast("int").alias("place")).distinct().toArrow()
    bits = np.zeros(SCREEN_BITS, np.uint8)
    bits[places.column("place").to_numpy()] = 1
    return np.packbits(bits, bitorder="little")


def _agreement(pairs: Iterable[tuple[list[int], list[int]]]) -> float:
    """Share of an item's values that stand for the document's value they mostly stand for; 1 without values."""
    counts = Counter(v for ours, theirs in pairs for v in zip(ours, theirs))
    most: dict[int, int] = {}
    for (ours, _), n in counts.items():
        most[ours] = max(n, most.get(ours, 0))
    return sum(most.values()) / counts.total() if counts else 1.0


def judge(item: list[dict], found: list[dict], min_share: float, min_agreement: float) -> tuple[float, float] | None:
    """Share and agreement with which a document holds an item; None if it doesn't.

    Both lists hold ``window``, ``place`` and ``slots``: of all windows of the
    item, and of those that the document shares with it. The document is
    judged as a whole, which finds an item in scattered or reordered parts,
    and then by occurrences: windows that lie about as far from each other as
    in the item. The first that passes counts, those with most windows in
    place before others.
    """
    item = sorted(item, key=lambda x: (x["window"], x["slots"]))
    found = sorted(found, key=lambda x: x["place"])
    ours, theirs = (np.array([x["window"] for x in side], np.int64) for side in (item, found))
    total = len(np.unique(ours))
    first, end = np.searchsorted(ours, theirs), np.searchsorted(ours, theirs, "right")

    def passes(a: np.ndarray, b: np.ndarray) -> tuple[float, float] | None:
        share = len(np.unique(ours[a])) / total
        if share < min_share:
            return None
        agreement = _agreement((item[i]["slots"], found[j]["slots"]) for i, j in zip(a.tolist(), b.tolist()))
        return (share, agreement) if agreement >= min_agreement else None

    if whole := passes(first, np.arange(len(found))):
        return whole
    # Every window of the document with every equal one of the item, by how far they lie apart.
    n = end - first
    b = np.repeat(np.arange(len(found)), n)
    a = np.arange(len(b)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
    places = np.array([x["place"] for x in item], np.int64)
    shift = np.array([x["place"] for x in found], np.int64)[b] - places[a]
    order = np.argsort(shift, kind="stable")
    a, b, shift = a[order], b[order], shift[order]
    drift = int(MAX_DRIFT * (np.ptp(places) + WINDOW_WORDS))
    centres, support = np.unique(shift, return_counts=True)
    low, high = np.searchsorted(shift, centres - drift), np.searchsorted(shift, centres + drift, "right")
    for k in np.argsort(-support, kind="stable").tolist():
        if high[k] - low[k] < min_share * total:
            continue
        near = low[k] + np.argsort(np.abs(shift[low[k] : high[k]] - centres[k]), kind="stable")
        near = near[np.unique(a[near], return_index=True)[1]]  # of each window of the item the one nearest to its place
        if one := passes(a[near], b[near]):
            return one
    return None


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_share: float = MIN_SHARE,
    min_agreement: float = MIN_AGREEMENT,
) -> DataFrame:
    """Benchmark items that documents hold, one row for each document and item.

    Returns the document id, the item id, ``share`` (of the item's distinct
    template windows that the document or one occurrence in it has),
    ``agreement`` (share of placeholder values that correspond; 1 if there are
    none) and ``row_key``.

    Items and documents that are null, empty or shorter than a window match
    nothing. Repeated items and rows give their rows once. A document without
    an id is reported with a null id.
    """
    items = benchmark.select(
        row_key(benchmark, item_col, item_text_col).alias("key"), F.col(item_col).alias("id"), F.col(item_text_col).alias("text")
    ).distinct()
    item_windows = cut(template_windows(items))
    place = F.struct("window", "place", "slots")
    whole = item_windows.groupBy("key").agg(F.first("id").alias("item"), F.collect_list(place).alias("ours"))
    distinct = item_windows.select("key", "window").distinct()
    totals = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("windows"))
    rows = docs.select(row_key(docs, id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # A set, as repeated rows have equal windows. It is no longer than the document.
    held = (
        template_windows(rows, _screen(item_windows))
        .withColumnsRenamed({"key": "row_key", "id": "doc"})
        .join(distinct.join(totals, "key"), "window")
        .groupBy("row_key", "key")
        .agg(F.first("doc").alias("doc"), F.first("windows").alias("windows"), F.collect_set(place).alias("found"))
        .where(F.size(F.array_distinct("found.window")) >= min_share * F.col("windows"))
        .join(whole, "key")
        .select("row_key", "doc", "item", "ours", "found")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            results = [judge(a.as_py(), b.as_py(), min_share, min_agreement) for a, b in zip(part.column(3), part.column(4))]
            good = [i for i, x in enumerate(results) if x]
            measures = [pa.array([results[i][k] for i in good], pa.float64()) for k in (0, 1)]
            taken = part.select([0, 1, 2]).take(pa.array(good, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, *measures], ["row_key", "doc", "item", "share", "agreement"])

    doc_kind, item_kind = (held.schema[c].dataType.simpleString() for c in ("doc", "item"))
    judged = map_arrow(held, run, f"row_key bigint, doc {doc_kind}, item {item_kind}, share double, agreement double")
    return judged.select(
        F.col("doc").alias(id_col), F.col("item").alias(item_col), "share", "agreement", "row_key"
    ).distinct()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep the rows of ``docs`` that hold no benchmark item; takes the options of ``contaminated``."""
    key = unused_name(docs, "row_key")
    found = contaminated(docs, benchmark, id_col, text_col, **options).select(F.col("row_key").alias(key)).distinct()
    return docs.withColumn(key, row_key(docs, id_col, text_col)).join(found, key, "left_anti").drop(key)
