"""Licence notices in documents; phrase places against a plain search."""

import random
import re

from lineagewave.llm import jobs
from lineagewave.llm.license_scan import NOTICES, PHRASES, find_notices

SCHEMA = "doc_id bigint, text string, found int, n_words string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_phrases_equal_a_plain_search(spark):
    r = random.Random(2)
    pool = ["CC", "by", "all", "rights", "RESERVED", "General", "public", "license", "Ünï", "—", "x1", "\n", "cc-by", "reserved."]
    rows = [(i, " ".join(r.choices(pool, k=r.choice([1, 5, 60, 900])))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "- \t"), (103, "all rights reserved " * 20_000), (None, "cc by"), (1, rows[1][1])]
    got = find_notices(spark.createDataFrame([(*row, 0, "x") for row in rows], SCHEMA)).collect()
    assert len(got) == len(rows)
    for (doc_id, text), row in zip(rows, got):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = sorted((i, label) for label, p in PHRASES.items() for n in [len(p.split())] for i in range(len(words)) if words[i : i + n] == p.split())
        assert row.doc_id == doc_id and row.n_words == len(words)
        assert [(f.start, f.label) for f in row.found if f.label in PHRASES] == want


def test_every_notice_is_found_in_its_own_words_only(spark):
    filler = "some other words about a public matter with a version and a license in it"
    rows = [(i, f"{filler}. {re.sub('[][]', '', notice).upper()}; {filler}") for i, notice in enumerate(NOTICES.values())]
    rows += [(50, filler), (51, "the license of MIT students"), (52, "Version 2.0 of the License. Apache is a web server.")]
    got = {r.doc_id: {f.label: f.score for f in r.found if f.label in NOTICES} for r in find_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for i, label in enumerate(NOTICES):
        assert got[i][label] > 0.9
    assert not got[50] and not got[51] and not got[52]
    wrapped = "// Permission is hereby granted, free of charge, to any person\n// obtaining a copy of THIS software and its files, to deal in the\n// Software without restriction."
    found = find_notices(spark.createDataFrame([(1, wrapped)], "doc_id bigint, text string")).first().found
    assert [f.label for f in found] == ["mit-text"]


def test_empty_table_and_job_columns(spark, scratch):
    assert find_notices(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    rows = [(1, "Licensed under CC BY-NC 4.0. All rights reserved."), (2, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in jobs.license_notices(spark, scratch).collect()}
    assert got[1] == (10, 2, 2, 7, "cc-by,reserved", "cc-by,cc-by-nc-4.0,reserved", 1.0)
    assert got[2] == (0, 0, None, None, "", "", 0.0)
