"""The training-data operators on small invented rows, against plain versions.

All texts, passwords, keys and insults here are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from lineagewave.llm import (
    decontaminate,
    importance,
    language,
    line_quality,
    mixture,
    repeats,
    secret_scan,
    simhash,
    token_store,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Nulls, blanks, repeated rows and ids, a missing id, and wide characters.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "Ünï ¿cödé? 漢字 😀  x"), (4, "Ünï ¿cödé? 漢字 😀  x"), (5, "one two"), (5, "another text"), (None, "no id here"), (6, "a" * 200_000)]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(2, 7))) for _ in range(n))


def docs_of(spark, rows):
    """Documents with columns that the operators' own names could clash with."""
    return spark.createDataFrame(rows, "doc_id bigint, text string").withColumns(
        {"row_key": F.lit("mine"), "bits": F.lit(1), "hash": F.lit(2), "source": F.lit("s"), "lang": F.lit("en"), "quality": F.lit(0)}
    )


def near_copies():
    base = prose(1, 400).split()
    rows = [(10, " ".join(base)), (11, " ".join(base)), (12, " ".join([*base[:200], "other", *base[201:]])), (13, prose(2, 300)), (9, " ".join([*base, "end"]))]
    return rows + ODD


def test_near_duplicates_equal_all_pairs(spark):
    rows = near_copies()

    def bits(text):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        h = [xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [bits(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    got = simhash.near_duplicates(docs_of(spark, rows)).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got) == want
    kept = simhash.drop_near_duplicates(docs_of(spark, rows))
    assert kept.columns == docs_of(spark, rows).columns and kept.count() == len(set(group))


def test_tree_finds_all_numbers_within_the_radius():
    r = random.Random(4)
    values = list({r.getrandbits(9) for _ in range(200)})
    tree = simhash.BKTree(values[0])
    for v in values[1:]:
        tree.add(v)
    for radius in range(4):
        assert sorted(tree.within(77, radius)) == sorted(v for v in values if (v ^ 77).bit_count() <= radius)


def test_token_files_round_trip(spark, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = ODD + [(7, "a  b \n c,\n\nd. e,, f.g <|endoftext|> it's 3.5%\0 z "), (8, " lead, trail. ")]
    token_store.write_tokens(docs_of(spark, rows), f"{scratch}/t", file, 2)
    back = token_store.read_tokens(spark, f"{scratch}/t")
    plain = Tokenizer.from_file(file)
    want = Counter((i, tuple([*plain.encode(t or "", add_special_tokens=False).ids, 2])) for i, t in rows)
    got = sorted(back.collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == want
    assert [r.doc_id or 0 for r in got] == sorted(i or 0 for i, _ in rows)
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:k]) for k in range(len(got))]
    sums = {r.start: r.ids_crc32 for r in token_store.token_checksums(back).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got}


def test_token_files_can_keep_the_order_of_the_rows(spark, scratch):
    order = [5, 9, 2, 5, 7, 1]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = spark.createDataFrame([(i, f"text {i}") for i in order], "doc_id bigint, text string").coalesce(1)
    token_store.write_tokens(rows, f"{scratch}/t", file, 2, by_id=False)
    assert [r.doc_id for r in token_store.read_tokens(spark, f"{scratch}/t").orderBy("start").collect()] == order


def test_language_of_unseen_texts(spark):
    r = random.Random(5)
    letters = {"aa": "abcdeé", "bb": "fghijü", "cc": "абвгд"}
    rows = [(i, lang, " ".join("".join(r.choices(letters[lang], k=5)) for _ in range(30))) for i in range(90) for lang in letters]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    known = language.prototypes(table.where("doc_id < 45"))
    found = language.identify(table.where("doc_id >= 45"), known).join(table, ["doc_id"]).where("row_key = xxhash64(doc_id, text)")
    assert found.count() == 135 and found.where("lang_pred <> lang or score not between 0 and 1").count() == 0
    odd = {r.doc_id: r.lang_pred for r in language.identify(docs_of(spark, ODD), known).collect()}
    assert odd[1] == odd[2] == odd[3] == "und"
    assert {r.lang_pred for r in language.identify(docs_of(spark, ODD), {}).collect()} == {"und"}


def test_texts_in_unlabelled_languages_go(spark):
    r = random.Random(11)
    parts = {"aa": "the and ing er on st re ou".split(), "bb": "ung sch ein ich der en ge ke".split(), "new": "szy prz owi nia rz cz kie wa".split()}
    text = lambda lang, n: " ".join("".join(r.choices(parts[lang], k=r.randint(1, 3))) for _ in range(n))
    labelled = spark.createDataFrame([(i, lang, text(lang, 80)) for i in range(60) for lang in ("aa", "bb")], "doc_id bigint, lang string, text string")
    letters = lambda n: "".join(r.choices("abcdefghijklmnopqrstuvwxyz  ", k=n))
    good = [text("aa", 80), text("bb", 2), text("aa", 3), text("bb", 20), "the " * 90, f"{text('aa', 60)} {text('new', 40)}"]
    bad = [text("new", 80), text("new", 200), letters(600), letters(3000)]
    docs = spark.createDataFrame([*enumerate(good + bad)], "doc_id bigint, text string")
    kept = language.drop_unidentified(docs, *language.learn(labelled))
    assert sorted(x.doc_id for x in kept.collect()) == [*range(len(good))]


def test_least_scores_come_from_all_texts(spark):
    r = random.Random(3)
    texts = ["".join(r.choices("abcd", k=14)) for _ in range(2500)]
    rows = [(i, "aa", text) for i, text in enumerate(texts)]
    _, least = language.learn(spark.createDataFrame(rows, "doc_id bigint, lang string, text string"))
    grams = [language.trigrams(text) for text in texts]
    own = [language.profile(*np.unique(g, return_counts=True)) / len(g) for g in grams]
    total = sum(own)
    scores = []
    for g, profile in {text: pair for text, pair in zip(texts, zip(grams, own))}.values():
        firsts = np.sort(np.unique(g, return_index=True)[1])
        if len(firsts) >= 8:
            piece, others = language.profile(*np.unique(g[: firsts[7] + 1], return_counts=True)), total - profile
            scores.append(others @ piece / np.linalg.norm(others) / np.linalg.norm(piece))
    place = int(np.ceil(language.MISLABELLED * len(scores))) - 1
    assert least["aa"][3] > 0 and least["aa"][3] == pytest.approx(language.NEEDED * np.sort(scores)[place], rel=1e-6)


def test_lines_are_judged_alone():
    good = prose(6, 30) + "."
    text = "\n".join([good, "Home | News | Contact", "BUY!! NOW!! CHEAP!!", "a%%% b&&& c###", "All rights reserved.", good])
    cleaned, n, _, symbols, duplicates, repeated, failed, kept = line_quality.clean(text)
    assert cleaned == f"{good}\n{good}" and duplicates == 1 and symbols == 11 and n == len(text.split())
    assert repeated == 60 and failed and not kept
    assert line_quality.clean(good)[6:] == (False, True) and line_quality.clean(None)[1:] == (0, 0, 0, 0, 0, True, False)


def test_mixture_reaches_its_weights(spark):
    rows = [(i, f"t{i}", "big" if i % 10 else None) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("absent", 9.0)], "source string, weight double")
    mixed = mixture.mix(docs, weights, copy_col="copy")
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert n[None] == pytest.approx(15_000, rel=0.05) and n["big"] == pytest.approx(5_000, rel=0.05)
    assert mixed.distinct().count() == mixed.count()
    steps = mixture.poisson_steps(2.5)
    assert steps[0] == pytest.approx(np.exp(-2.5)) and steps[-1] == pytest.approx(1) and mixture.poisson_steps(0) == []


def test_secrets_by_rule_and_by_network(spark):
    r = random.Random(8)
    key = lambda n: "".join(r.choices("0123456789abcdef", k=n))
    text = f'é "api_key": "{key(12)}" token=short AKIA{"Q1" * 8} {key(40)}'
    assert [s[0] for s in secret_scan.rule_spans(text)] == ["assign", "access", "hex"]
    rows = [(i, f"{prose(i, 9)} password={key(18)} {prose(i + 900, 5)} host{i % 50}.example.com/{prose(i, 1)}") for i in range(300)]
    net = secret_scan.learn_secrets(docs_of(spark, rows))
    alone = [f"{prose(i, 5)} {key(18)} {prose(i + 50, 5)}" for i in range(50)]
    assert sum(len(secret_scan.scan(t, net)[1]) == 1 for t in alone) >= 40
    assert sum(len(secret_scan.scan(f"see host{i}.example.com/page now", net)[1]) for i in range(50)) <= 5
    few = secret_scan.learn_secrets(docs_of(spark, [*rows[:3], *ODD]))
    assert sum(len(secret_scan.scan(t, few)[1]) == 1 for t in alone) >= 40
    # Names and addresses made up for the test.
    ordinary = ["see docs/summary_{0}.html", "notes-of-2024-03-{0}.txt is new", "ask anna.smith{0}@mail.example.com", "release.candidate.{0}"]
    assert sum(len(secret_scan.scan(t.format(i), few)[1]) for t in ordinary for i in range(10, 40)) <= 3
    assert {len(r.spans) for r in secret_scan.find_secrets(docs_of(spark, ODD), net).where("doc_id <= 4").collect()} == {0}


def test_network_learns_from_every_candidate(spark, monkeypatch):
    # Values made up for the test. Each part learns alone between the rounds, and none is left out.
    rows = [(i, f"{prose(i, 4)} password={i:08x}{i * 7919:010x} {prose(i + 9, 3)} page{i}.example.com") for i in range(400)]
    learnt = []
    fit = secret_scan.fit_network
    monkeypatch.setattr(secret_scan, "fit_network", lambda examples: learnt.append(examples.count()) or fit(examples))
    monkeypatch.setattr(secret_scan, "PART_EXAMPLES", 500)
    net = secret_scan.learn_secrets(docs_of(spark, rows))
    pieces = {view for _, text in rows for span in secret_scan.candidates(text) for view in secret_scan.views(text, *span)}
    assert learnt == [len(pieces) + 2 * secret_scan.GENERATED]
    assert len(secret_scan.scan("the key 9f86d081884c7d659a2feaa0c55ad015 is new", None)[1]) == 1
    assert sum(len(secret_scan.scan(f"{prose(i, 5)} Zk{i:03}q8RtYw3LmN5vXc7Jb2Hd {prose(i, 3)}", net)[1]) for i in range(50)) >= 40


def test_questions_are_found_with_other_values(spark):
    ask = "A train with {0} wagons leaves {1} at noon and after {0} stops it reaches the coast, how many wagons does the train have left then?"
    bench = spark.createDataFrame([(1, ask.format(12, "Rome")), (2, None), (3, "too short")], "item_id bigint, text string")
    rows = [(20, prose(1, 40) + ". " + ask.format(12, "Rome") + " " + prose(2, 40)), (21, ask.format(77, "Oslo")), (22, prose(3, 90))]
    rows += [(23, ask.format(12, "Rome")[:60]), *ODD]
    found = decontaminate.contaminated(docs_of(spark, rows), bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(20, 1), (21, 1)}
    assert decontaminate.drop_contaminated(docs_of(spark, rows), bench).count() == len(rows) - 2


def test_questions_are_found_beside_others_of_their_template(spark):
    ask = (
        "A baker in {0} sells {1} loaves before noon and {2} rolls after lunch, then gives {3} cakes to {4} "
        "and keeps the rest, how much did the baker sell?"
    )
    first, second = ask.format("Rome", 12, 30, 7, "Anna"), ask.format("Oslo", 45, 8, 21, "Ben")
    bench = spark.createDataFrame([(1, first), (2, second)], "item_id bigint, text string")
    rows = [(30, f"{first} {prose(60, 30)}. {second}"), (31, f"{prose(61, 9)}. {second} {ask.format('Kyiv', 3, 99, 4, 'Mia')}")]
    found = decontaminate.contaminated(docs_of(spark, rows), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(30, 1), (30, 2), (31, 1), (31, 2)]


def test_questions_of_parallel_phrases_are_found(spark):
    asks = [
        "Each week he trains: on Monday he runs 3 miles, on Tuesday he runs 5 miles, on Friday he runs 8 miles, on Sunday he runs 2 miles.",
        "She shared them and gave Anna 3 sweets, gave Ben 5 sweets, gave Carl 9 sweets, gave Dora 4 sweets, gave Emil 6 sweets.",
    ]
    bench = spark.createDataFrame([*enumerate(asks)], "item_id bigint, text string")
    rows = [(40 + i, f"{prose(70 + i, 20)}. {ask} {prose(80 + i, 20)}") for i, ask in enumerate(asks)]
    found = decontaminate.contaminated(docs_of(spark, rows), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(40, 0), (41, 1)]


def test_good_documents_are_drawn(spark):
    rows = [(i, prose(i % 40, 60)) for i in range(160)] + [(i, prose(i, 60).upper() + "!!") for i in range(160, 200)]
    docs = docs_of(spark, rows)
    ratios = importance.log_ratios(docs.where("doc_id < 80"), docs)
    drawn = importance.resample(docs, ratios, 0.8).where("kept")
    assert drawn.count() == 160 and drawn.where("doc_id >= 160").count() == 0
    assert importance.resample(docs_of(spark, ODD), ratios, 1.0).where("kept").count() == len(ODD)
    assert not importance.log_ratios(docs.limit(0), docs).any()


def test_short_texts_are_not_drawn_for_want_of_evidence(spark):
    good = [(i, prose(i, 60)) for i in range(60)]
    bad = [(100 + i, "buy cheap pills now " * 20) for i in range(60)]
    short = [(200, None), (201, ""), (202, "ok"), (203, "asdf qwer zxcv"), (204, " ".join(prose(1, 3).split()[:3]))]
    docs = docs_of(spark, good + bad + short)
    ratios = importance.log_ratios(docs.where("doc_id < 60"), docs)
    drawn = importance.resample(docs, ratios, len(good) / len(good + bad + short)).where("kept")
    assert {r.doc_id for r in drawn.collect()} == {i for i, _ in good}


def test_passages_equal_a_plain_comparison(spark):
    shared, long = prose(30, 51), prose(31, 130)
    rows = [(3, f"{prose(32, 17)} {shared} {prose(33, 23)}"), (4, f"{prose(34, 61)} {shared}"), (5, long), (6, long), (7, f"x {long[:400]}")]
    rows += [(8, " ".join(["same"] * 120)), (9, " ".join(["same"] * 70)), (2, f"{prose(35, 49)} {shared.rpartition(' ')[0]}"), *ODD]
    want = Counter()
    for i, text in rows:
        w = (text or "").encode().split()
        earlier = {tuple(v[k : k + 50]) for j, t in rows if None not in (i, j) and j < i for v in [(t or "").encode().split()] for k in range(len(v) - 49)}
        gone = {k + o for k in range(len(w) - 49) if tuple(w[k : k + 50]) in earlier for o in range(50)}
        want[i, b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone)] += 1
    got = repeats.remove_repeats(repeats.repeated_passages(docs_of(spark, rows))).collect()
    assert Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in got) == want


def test_toxicity_of_unseen_texts(spark):
    r = random.Random(9)
    bad = ["grolk", "snarf", "idiot", "blech"]
    rows = [(i, " ".join([*prose(i, 30).split(), *(r.sample(bad, 2) if i % 4 == 0 else [])]), int(i % 4 == 0) ^ int(r.random() < 0.03)) for i in range(800)]
    labelled = spark.createDataFrame(rows[:600], "doc_id bigint, text string, toxic int")
    model = toxicity.learn_toxicity(labelled.drop("toxic"), labelled.drop("text"))
    right = sum((model.score(t) >= 0.5) == (i % 4 == 0) for i, t, _ in rows[600:])
    assert right >= 190
    scores = [x.score for x in toxicity.score_toxicity(docs_of(spark, ODD), model).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert toxicity.learn_toxicity(docs_of(spark, ODD), labelled.drop("text").limit(0)).score("x") < 0.01


def test_pipeline_on_odd_and_on_no_documents(spark, scratch):
    spark.createDataFrame([(1, prose(50, 30))], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [*near_copies(), (40, f"{prose(51, 9)}. {prose(50, 30)}")]
    for docs in (docs_of(spark, rows), docs_of(spark, []).limit(0)):
        size = docs.count()
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, scratch)
            if name != "token output":
                assert out.columns == docs.columns
                docs = spark.createDataFrame(out.collect(), out.schema)
        assert out.count() == docs.count() and (out.count() > 0) == (size > 0)
