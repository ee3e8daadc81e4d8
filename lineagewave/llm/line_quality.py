"""Clean documents line by line, and reject those that lose too much text.

Each line is judged alone: lines of shouting or of symbols, navigation and
boilerplate go. A document is rejected if the lines that went held too much
of it, or if it fails the checks on the whole text: too few words, or too
many words in repeated runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lineagewave.llm.texts import row_key, slices, window_hashes, word_codes, words
from lineagewave.session import map_arrow

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MIN_WORDS = 20
RUN_WORDS = 8
MAX_REPEATED_PERCENT = 30
#: A document may lose at most this share of its words with its lines.
MAX_LOST = 0.5
#: Symbols for each word from which a line is no prose.
SYMBOLS_PER_WORD = 0.5
#: Separators with which menus and breadcrumb trails are written, and how many make a line one.
SEPARATORS, MIN_SEPARATORS = "|»›•·", 2
BOILERPLATE = re.compile(
    r"all rights reserved|licensed under|released under|terms of (?:use|service)|privacy policy|cookie policy|"
    r"use cookies|enable javascript|sign up|log in to|subscribe to our|click here|read more",
    re.IGNORECASE,
)
#: Longer lines that mention a boilerplate phrase are prose about it.
BOILERPLATE_WORDS = 20


def line_fault(line: str) -> str | None:
    """Why a line with words should go: ``punctuation``, ``navigation`` or ``boilerplate``; else None."""
    n = len(line.split())
    if sum(map(line.count, SEPARATORS)) >= MIN_SEPARATORS:
        return "navigation"
    if sum(map(line.count, SYMBOLS)) > SYMBOLS_PER_WORD * n or (line.isupper() and line.count("!") > n / 2):
        return "punctuation"
    if n <= BOILERPLATE_WORDS and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_words(found: list[bytes], size: int = RUN_WORDS) -> int:
    """How many words lie in runs of ``size`` words that occur at least twice."""
    hashes = window_hashes(word_codes(found), size)
    if len(hashes) < 2:
        return 0
    order = np.argsort(hashes, kind="stable")
    same = np.concatenate([[False], np.diff(hashes[order]) == 0, [False]])
    starts = order[same[1:] | same[:-1]]
    edges = np.bincount(starts, minlength=len(found) + 1) - np.bincount(starts + size, minlength=len(found) + 1)
    return int(np.count_nonzero(np.cumsum(edges)))


def clean(text: str | None) -> tuple:
    """The cleaned text, measures of the original text and the verdicts on it."""
    text = text or ""
    found = words(text)
    kept_lines, lost, duplicates, seen = [], 0, 0, set()
    for line in text.split("\n"):
        if n := len(words(line)):
            duplicates += line in seen
            seen.add(line)
            if line_fault(line):
                lost += n
                continue
        kept_lines.append(line)
    n, repeats = len(found), repeated_words(found)
    failed = n < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n
    chars, symbols = len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS))
    return "\n".join(kept_lines), n, chars, symbols, duplicates, repeats, failed, not failed and lost <= MAX_LOST * n


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Clean and judge every row of ``docs``.

    Returns the id, ``clean_text`` (without the lines that failed), the
    measures ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines with words that equal an earlier one) and ``n_repeat_words`` of the
    original text, ``base_failed`` (by the checks on the whole text), ``kept``
    and ``row_key``. A null text counts as an empty one, which has no word
    and is rejected. Repeated rows are judged alike.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    names = ["row_key", id_col, "clean_text", *measures, "base_failed", "kept"]
    kinds = [pa.string(), *[pa.int64()] * len(measures), pa.bool_(), pa.bool_()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = zip(*map(clean, part.column(2).to_pylist()))
            yield pa.RecordBatch.from_arrays([*part.columns[:2], *map(pa.array, found, kinds)], names)

    rows = docs.select(row_key(docs, id_col, text_col).alias("row_key"), docs[id_col], docs[text_col])
    counts = ", ".join(f"{m} bigint" for m in measures)
    return map_arrow(rows, run, f"row_key bigint, `{id_col}` {kind}, clean_text string, {counts}, base_failed boolean, kept boolean")
