"""Find licence notices in documents through an index of their rarest words.

Every template is a notice with its mandatory phrases. The index holds, for its
rarest words, the places where they stand in the template. How rare a word is
follows from the number of documents that have it. A document looks up only
those of its words that are in the index, the rarest of each template. Words
that point to the same place of the same notice support each other, and a
candidate counts if all mandatory phrases stand where the template has them.

The templates are few and fixed, so index and counts travel to every task.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagewave.llm.texts import slices
from lineagewave.session import map_arrow

#: Short phrases by label, of which every place counts.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

#: Notices by label. Mandatory phrases stand in brackets; words between them may differ.
NOTICES = {
    "0bsd": "[permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted] [the software is provided as is]",
    "agpl-3.0": "under the terms of the [gnu affero general public license] as published by the free software foundation either [version 3]",
    "apache-2.0": "licensed under the [apache license version 2 0]",
    "artistic-2.0": "licensed under the [artistic license 2 0]",
    "bsd": "[redistribution and use in source and binary forms with or without modification are permitted] provided that the following conditions are met",
    "bsl-1.0": "distributed under the [boost software license version 1 0]",
    "cc-by-4.0": "licensed under a [creative commons attribution 4 0] international license",
    "cc-by-nc-4.0": "licensed under [cc by nc 4 0]",
    "cc-by-nc-sa-4.0": "licensed under [cc by nc sa 4 0]",
    "cc-by-nd-4.0": "licensed under [cc by nd 4 0]",
    "cc-by-sa-4.0": "licensed under [cc by sa 4 0]",
    "cc0-1.0": "released under [cc0 1 0]",
    "epl-2.0": "available under the terms of the [eclipse public license 2 0]",
    "gpl-2.0": "licensed under the [gnu general public license version 2]",
    "gpl-3.0": "licensed under the [gnu general public license version 3]",
    "lgpl": "under the terms of the [gnu lesser general public license]",
    "mit": "released under the [mit license]",
    "mit-text": "[permission is hereby granted free of charge to any person obtaining a copy] of this software and associated documentation files [to deal in the software without restriction]",
    "mpl-2.0": "subject to the terms of the [mozilla public license] v [2 0]",
    "unlicense": "this is free and unencumbered software [released into the public domain]",
}

#: Rarest words of a notice that the index holds.
INDEXED_WORDS = 3
#: Words by which parts of a notice may be shifted in a document.
SLACK = 8

#: Letters in lower case, digits and bytes of wider characters; all other bytes become spaces.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


class Template:
    """The words of a notice, and its mandatory phrases with their places."""

    def __init__(self, label: str, notice: str, slack: int):
        self.label, self.slack = label, slack
        self.words, self.phrases = [], []
        for phrase, between in re.findall(r"\[(.*?)\]|([^\[\]]+)", notice):
            if phrase:
                self.phrases.append((len(self.words), words(phrase)))
            self.words += words(phrase or between)


def templates(phrases: dict[str, str], notices: dict[str, str]) -> list[Template]:
    exact = [Template(label, f"[{phrase}]", 0) for label, phrase in phrases.items()]
    return exact + [Template(label, notice, SLACK) for label, notice in notices.items()]


def document_counts(docs: DataFrame, vocabulary: set[bytes], text_col: str = "text") -> dict[bytes, int]:
    """In how many documents each word of the vocabulary stands; the empty word counts all documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for part in slices(batches):
            counts[b""] += part.num_rows
            for text in part.column(0).to_pylist():
                counts.update(vocabulary.intersection(words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    # One row for each word of the templates.
    found = map_arrow(docs.select(text_col), run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in found.collect()}


class NoticeIndex:
    """Places of each template's rarest mandatory words."""

    def __init__(self, found: list[Template], counts: dict[bytes, int]):
        self.templates = found
        self.weight = {w: math.log((counts.get(b"", 0) + 2) / (counts.get(w, 0) + 1)) for t in found for w in t.words}
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        self.needed = []
        for number, template in enumerate(found):
            places = defaultdict(list)
            for start, phrase in template.phrases:
                for at, word in enumerate(phrase, start):
                    places[word].append(at)
            rarest = sorted(places, key=lambda w: (-self.weight[w], w))[:INDEXED_WORDS]
            self.needed.append(len(rarest))
            for word in rarest:
                self.postings.setdefault(word, []).extend((number, at) for at in places[word])

    def _candidates(self, text: list[bytes]) -> Iterator[tuple[Template, int]]:
        """Templates with the places in ``text`` at which all their indexed words put them."""
        if self.postings.keys().isdisjoint(text):
            return
        starts = defaultdict(lambda: defaultdict(list))
        for at, word in enumerate(text):
            for number, place in self.postings.get(word, ()):
                starts[number][word].append(at - place)
        for number, by_word in starts.items():
            if len(by_word) == self.needed[number]:
                template = self.templates[number]
                rarest, *others = sorted((np.unique(s) for s in by_word.values()), key=len)
                for other in others:
                    first = np.searchsorted(other, rarest - template.slack)
                    behind = np.searchsorted(other, rarest + template.slack, "right")
                    rarest = rarest[first < behind]
                yield from ((template, start) for start in rarest.tolist())

    def find(self, text: list[bytes]) -> list[tuple[str, int, float]]:
        """Label, first word and score of every notice in ``text``.

        The score is the share of the notice's words found around its place,
        weighted by how rare they are.
        """
        found = {}
        for template, start in self._candidates(text):
            places = [_place(text, start + at, phrase, template.slack) for at, phrase in template.phrases]
            if None not in places:
                around = text[max(0, start - template.slack) : start + len(template.words) + template.slack]
                common = Counter(around) & Counter(template.words)
                score = sum(self.weight[w] * n for w, n in common.items()) / sum(self.weight[w] for w in template.words)
                key = places[0], template.label
                found[key] = max(found.get(key, 0.0), min(score, 1.0))
        return [(label, at, score) for (at, label), score in sorted(found.items())]


def _place(text: list[bytes], at: int, phrase: list[bytes], slack: int) -> int | None:
    """Where ``phrase`` stands in ``text``, as near to ``at`` as possible and within ``slack`` words of it."""
    for shift in sorted(range(-slack, slack + 1), key=abs):
        start = at + shift
        if start >= 0 and text[start : start + len(phrase)] == phrase:
            return start
    return None


def find_notices(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find licence notices and phrases in every document.

    Returns ``(<id_col>, n_words, found)``, one row for each row of ``docs``;
    ``found`` lists label, start (the place of the first mandatory word, from 0)
    and score (0 to 1) of each notice by its place. Null and empty texts have no
    words and no notices. Repeated rows are scanned each for itself.
    """
    known = templates(phrases, notices)
    index = NoticeIndex(known, document_counts(docs, {w for t in known for w in t.words}, text_col))
    rows = docs.select(docs[id_col], docs[text_col])
    item = pa.struct([("label", pa.string()), ("start", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts, found = [], []
            for text in part.column(1).to_pylist():
                split = words(text)
                counts.append(len(split))
                found.append([dict(zip(("label", "start", "score"), f)) for f in index.find(split)])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(item))], [id_col, "n_words", "found"])

    kind = rows.schema[id_col].dataType.simpleString()
    return map_arrow(rows, run, f"`{id_col}` {kind}, n_words bigint, found array<struct<label string, start bigint, score double>>")
