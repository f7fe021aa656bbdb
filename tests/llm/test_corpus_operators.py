"""Every corpus operator against a plain computation over small rows made up here, odd ones included."""

import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from panelkit.llm import (
    decontamination,
    domain_mixing,
    jaccard_join,
    language_id,
    license_scan,
    line_dedup,
    quality_rules,
    token_files,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, passages string, covered string"
ODD = [None, "", " \n\t ", "x", "A b", "a B", "\n\n\n", "é ß 中文   z", "same line\n" * 40, "w" * 50_000, "go on and on " * 3000]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up prose: unrelated texts, a family of near copies, a shared passage, and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(900)]
    base = [rng.choice(words) for _ in range(90)]
    passage = " ".join(rng.choice(words) for _ in range(30))
    out = list(ODD)
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        out.append(" ".join(copy))
    out += [" ".join(rng.choice(words) for _ in range(25)) + " " + passage for _ in range(40)]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_groups_match_all_pairs(docs, empty, texts):
    sets = []
    for text in texts:
        w = spaced(lower(text))
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    least = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and least[i] != least[j]:
            low, high = sorted((least[i], least[j]))
            least = [low if x == high else x for x in least]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, 4, 85).collect()}
    assert found == {i: (len(s), least[i]) for i, s in enumerate(sets)}
    assert jaccard_join.similar_groups(empty).count() == 0


@pytest.mark.parametrize("length", [120, 500, 6000])
def test_pairs_that_share_little_are_not_compared(spark, length):
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    shared, base = text(length // 10), text(length)
    # Made-up texts: the first twelve share a passage only, the others all but one word, and some have a few words more.
    rows = [text(length) + shared for _ in range(12)] + [base[:i] + ["new"] + base[i + 1 :] + text(i % 3) for i in range(0, 48, 4)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], "doc_id long, text string")
    pairs = spark.createDataFrame(list(itertools.combinations(range(24), 2)), "a long, b long")
    close = {tuple(r) for r in jaccard_join._close(pairs, jaccard_join._describe(docs, 4), 80).select("a", "b").collect()}
    assert close == set(itertools.combinations(range(12, 24), 2))


def test_repeated_passages_go_from_later_texts(spark, empty):
    rows = [(1, "a\nb\nc\nd\nown one"), (2, "first\na\nb\nc\nd\nlast"), (3, "a\nb"), (4, None), (5, ""), (6, "x\ny\nz\nx\ny\nz"), (None, "a\nb\nc")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    cut = {r.doc_id: (r.text, r.n_removed) for r in found if r.doc_id}
    assert cut == {1: ("a\nb\nc\nd\nown one", 0), 2: ("first\nlast", 4), 3: ("a\nb", 0), 4: (None, 0), 5: ("", 0), 6: ("x\ny\nz", 3)}
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_overlapping_repeats_keep_the_first_window(spark):
    rows = [(1, "same\nsame\nsame\nsame"), (2, "p\nq\np\nq\np\nq\np"), (3, "a b\n\n c \nd"), (4, "x\na b\nc\n\t\nd\ny")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: "same\nsame\nsame", 2: "p\nq\np", 3: "a b\n\n c \nd", 4: "x\ny"}


def plain_removal(texts):
    """The same rules, text after text: {id: text without what stood before}."""
    windows, first = [], {}
    for doc, text in sorted(texts.items()):
        parts = re.split(r"(?<=[\n.!?。！？])", text)
        full = [(i, p.strip(" \n\r\t"), i == 0 or parts[i - 1].endswith("\n")) for i, p in enumerate(parts) if p.strip(" \n\r\t")]
        for three in zip(full, full[1:], full[2:]):
            if sum(len(p) for _, p, _ in three) >= 60 or three[1][2] and three[2][2]:
                windows.append((doc, three[0][0], three[2][0], tuple(p for _, p, _ in three)))
        windows += [(doc, i, i, p) for i, p, _ in full if len(p) >= 300]
    gone = {doc: set() for doc in texts}
    for doc, a, b, key in sorted(windows, key=lambda w: w[:3]):
        kept = first.setdefault(key, (doc, a, b))
        if kept != (doc, a, b):
            gone[doc] |= {i for i in range(a, b + 1) if kept[0] != doc or i > kept[2]}
    out = {}
    for doc, text in texts.items():
        parts = re.split(r"(?<=[\n.!?。！？])", text)
        rest = "".join(p for i, p in enumerate(parts) if i not in gone[doc])
        out[doc] = rest.rstrip("\n") if len(parts) - 1 in gone[doc] else rest
    return out


def test_line_removal_equals_plain_version(spark):
    rng = random.Random(8)
    phrases = ["A short one.", "Which goes on for a good while?", "no end here", "é 中文。", "x" * 320 + "!", "", " ", "3.14 is near", "line"]
    texts = {i: rng.choice(["\n", " "]).join(rng.choice(phrases) for _ in range(rng.randrange(12))) for i in range(120)}
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: r.text for r in found} == plain_removal(texts)


def test_repeated_sentences_go_from_long_lines(spark):
    # Made-up sentences.
    one, two, three = (f"Sentence {n} goes on for quite some words" for n in ("one", "two", "three"))
    passage = f"{one}. {two}! {three}."
    rows = [(1, passage), (2, passage), (3, f"Own start. {passage} Own end.\nNext line"), (4, f"Other start. {passage}\nNext line"), (5, f"{one}. {two}!"),
            (6, "Signed by Mr. J. R. Doe. Yes. Fine. Good."), (7, "Meet Mr. J. R. Doe. Yes. Fine. Good."),
            (8, "no full stop " * 30), (9, "no full stop " * 30)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == {
        1: (passage, 0), 2: ("", 3), 3: ("Own start. Own end.\nNext line", 3), 4: ("Other start.\nNext line", 3), 9: ("", 1), **{i: (t, 0) for i, t in rows[4:8]}}


def test_language_of_texts_not_learnt_from(spark, docs, empty):
    # Made-up sentences from two small vocabularies.
    rng = random.Random(1)
    vocabulary = {"en": "the and with other house thing when which".split(), "es": "el niño año que señor los cuando donde".split()}
    rows = [(lang, " ".join(rng.choices(words, k=20))) for lang, words in vocabulary.items() for _ in range(30)]
    profiles = language_id.learn(spark.createDataFrame([r for i, r in enumerate(rows) if i % 3], "lang string, text string"))
    assert all(profiles.identify(text)[0] == lang for lang, text in rows[::3])
    assert [profiles.identify(t)[0] for t in (None, "", "12 34 !?")] == ["und"] * 3
    assert language_id.learn(empty).identify("word") == ("und", 0.0)


def test_token_files_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    expected = []
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.tokenize(docs).collect())) == expected
    assert token_files.tokenize(empty).count() == 0


@pytest.mark.parametrize("ids", [[7], [5] * 4096, [0, 2**32 - 1], list(range(100)) + [50_000] * 3])
def test_blocks_keep_every_id(ids):
    assert token_files.unpack_block(token_files.pack_block(np.array(ids, dtype=np.uint32))).tolist() == ids


def test_licences(spark):
    cases = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy.\n// The above copyright notice and this permission\n// notice shall be included. The software is provided as is.": ["MIT"],
        "Released under the MIT License.\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0", "MIT"],
        "A licence to fish costs ten crowns.": [],
        "plain text": [], "": [], None: [],
    }
    found = license_scan.scan(spark.createDataFrame([(t, "clash") for t in cases], "text string, licences string")).collect()
    assert {r.text: r.licences for r in found} == cases


def test_licences_by_name(spark):
    spdx = {"MIT": "MIT", "Apache-2.0": "Apache-2.0", "MPL-2.0": "MPL-2.0", "BSD-3-Clause": "BSD-3-Clause", "BSD-2-Clause": "BSD-2-Clause", "ISC": "ISC",
            "AGPL-3.0-only": "AGPL-3.0", "LGPL-2.1-or-later": "LGPL", "GPL-3.0-or-later": "GPL-3.0", "GPL-2.0-only": "GPL-2.0", "EPL-2.0": "EPL-2.0",
            "BSL-1.0": "BSL-1.0", "Artistic-2.0": "Artistic-2.0", "Zlib": "Zlib", "Unlicense": "Unlicense", "WTFPL": "WTFPL", "CC0-1.0": "CC0-1.0",
            "CC-BY-4.0": "CC-BY-4.0", "CC-BY-SA-4.0": "CC-BY-SA-4.0", "CC-BY-NC-4.0": "CC-BY-NC-4.0", "CC-BY-NC-SA-4.0": "CC-BY-NC-SA-4.0"}
    cases = {f"# SPDX-License-Identifier: {name}\nimport os": [licence] for name, licence in spdx.items()} | {
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;": ["Apache-2.0", "MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "MIT License or the Apache License 2.0": ["Apache-2.0", "MIT"],
        "This file is not licensed under the MIT License.": [],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.": ["Apache-2.0"],
        "Students of MIT need a licence to drive.": [],
    }
    found = license_scan.scan(spark.createDataFrame([(t,) for t in cases], "text string")).collect()
    assert {r.text: r.licences for r in found} == cases


@pytest.mark.parametrize("mark", [";", ","])
@pytest.mark.parametrize("name, version, licence", [("", 2, "GPL-2.0"), ("", 3, "GPL-3.0"), ("Affero ", 3, "AGPL-3.0"), ("Lesser ", 3, "LGPL")])
def test_standard_gnu_notices(spark, name, version, licence, mark):
    notice = f"""/*
 * This program is free software{mark} you can redistribute it and/or modify
 * it under the terms of the GNU {name}General Public License as published by
 * the Free Software Foundation{mark} either version {version} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {name}General Public License for more details.
 *
 * You should have received a copy of the GNU {name}General Public License
 * along with this program; if not, see <https://www.gnu.org/licenses/>.
 */"""
    assert license_scan.scan(spark.createDataFrame([(notice,)], "text string")).first().licences == [licence]


def test_benchmark_passages(spark, docs, texts, empty):
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t)) for t in texts]
    long, short = words[-1][30:50], ["go", "on", "and"]
    benchmark = spark.createDataFrame([(1, " ".join(long)), (10, "Go, on; and"), (2, None), (None, "x"), (3, "!")], "item_id long, text string")
    runs = {tuple(long[i : i + 13]): "1" for i in range(len(long) - 12)} | {tuple(short): "10"}
    for row in decontamination.find_passages(docs, benchmark).collect():
        own, hit, items = words[row.doc_id], set(), set()
        for i in range(len(own)):
            for run, item in runs.items():
                if tuple(own[i : i + len(run)]) == run:
                    hit.update(range(i, i + len(run)))
                    items.add(item)
        assert (row.passages.n_words, row.passages.hit, row.passages.items) == (len(own), sorted(hit), sorted(items))
    assert decontamination.find_passages(docs, benchmark.where("false")).where("size(passages.hit) > 0").isEmpty()
    assert decontamination.find_passages(empty, benchmark).count() == 0


def test_toxicity_does_not_follow_group_names():
    # Made-up labelled sentences in which one group is named in most toxic ones.
    rng = random.Random(2)
    plain = [f"n{i}" for i in range(60)]
    made = []
    for i in range(400):
        toxic = i % 4 == 0
        group = "muslims" if rng.random() < (0.8 if toxic else 0.1) else "christians"
        made.append((" ".join(rng.choices(plain, k=12) + [group] + ["vile"] * (toxic and rng.random() < 0.9)), toxic))
    sets = [np.unique(toxicity.word_hash(text.split())) for text, _ in made]
    labels = np.array([float(toxic) for _, toxic in made])

    def gap(penalty):
        model = toxicity.fit(sets, labels, penalty)
        weight = dict(zip(model.words.tolist(), model.weights))
        one, other, vile = (weight[int(h)] for h in toxicity.word_hash(["muslims", "christians", "vile"]))
        assert vile > 1
        return abs(one - other)

    assert gap(50.0) < 0.3 * gap(0.0)
    assert toxicity.fit([], np.zeros(0)).bias == 0


def test_filter_by_id_keeps_what_is_wanted(spark):
    docs = spark.range(5000).selectExpr("id * 7 doc_id", "'x' text")
    found = jaccard_join._only(docs, docs.where("doc_id % 3 = 0").select("doc_id"))
    kept = [r.doc_id for r in found.collect()]
    assert found.columns == docs.columns and len(kept) == len(set(kept)) < 1700
    assert {i * 7 for i in range(5000) if i * 7 % 3 == 0} <= set(kept)
    # Each Python step of a task has a process of its own, and the texts go on to another one.
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()


def test_mixing_meets_targets_and_keeps_clean_texts(spark, empty):
    # Made-up texts of three domains, told apart by one word each.
    rng = random.Random(3)
    kinds = ["clean"] * 7 + ["poor"] * 2 + ["toxic"]
    rows = [(i, " ".join(rng.choices([f"n{k}" for k in range(50)], k=20)) + {"clean": "", "poor": " $$$", "toxic": " vile"}[kinds[i % 10]], kinds[i % 10]) for i in range(600)]
    rows += [(1000, None, None), (1001, "", None)]
    made = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    rates = domain_mixing.mixing_rates(made.drop("domain"), made.select("doc_id", "domain"))
    rate = {r.doc_id: r.rate for r in rates.collect()}
    assert min(rate[i] for i, _, d in rows if d == "clean") > 0.9
    assert max(rate[i] for i, _, d in rows if d in ("poor", "toxic")) < 0.3
    kept = {r.doc_id for r in domain_mixing.apply_rates(made, rates).collect()}
    assert {i for i, _, d in rows if d == "clean"} <= kept and len(kept) < 500
    assert domain_mixing.mixing_rates(empty, made.select("doc_id", "domain")).count() == 0


def test_labels_of_missing_texts_do_not_count(spark):
    # Made-up texts; most of the poor ones have a label but are no longer in the corpus.
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices([f"n{k}" for k in range(50)], k=20)) + (" $$$" if i % 10 == 0 else ""), "poor" if i % 10 == 0 else "clean") for i in range(600)]
    made = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    labels = made.select("doc_id", "domain").union(spark.createDataFrame([(i, "poor") for i in range(1000, 1100)], "doc_id long, domain string"))
    rates = domain_mixing.mixing_rates(made.drop("domain"), labels)
    assert all(r.poor < 0.01 for r in rates.collect() if r.doc_id % 10)
    kept = {r.doc_id for r in domain_mixing.apply_rates(made, rates).collect()}
    assert {i for i, _, d in rows if d == "clean"} <= kept


def test_known_signs_make_no_rows_of_their_own(spark):
    # Made-up texts; every other one is full of signs of its domain.
    rows = [(i, " ".join(f"bad{k}" for k in range(30)) if i % 2 else f"n{i} good", "poor" if i % 2 else "clean") for i in range(100)]
    made = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    shares = domain_mixing.domain_shares(made.drop("domain"), made.select("doc_id", "domain"), ["clean", "poor"])
    assert all((r.poor > 0.9) == (r.doc_id % 2 == 1) for r in shares.collect())
    plan = shares._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan


@pytest.mark.parametrize("many", [{"clean": 80, "poor": 12, "toxic": 8}, {"clean": 995, "poor": 3, "toxic": 2}, {"clean": 30, "poor": 50, "toxic": 20}])
def test_expected_tokens_meet_their_targets(spark, many):
    # Made-up probabilities: clean texts surely are, the others more or less.
    rng = random.Random(6)
    rows = []
    for d, n in many.items():
        for _ in range(n):
            sure = 1.0 if d == "clean" else rng.uniform(0.8, 1.0)
            rows.append((len(rows), rng.randrange(50, 150), *(sure if d == e else (1 - sure if e == "clean" else 0.0) for e in many)))
    shares = spark.createDataFrame(rows, "doc_id long, n_tokens int, clean double, poor double, toxic double")
    rates = domain_mixing.fit_rates(shares, domain_mixing.TARGET_WEIGHTS).collect()
    budget = sum(r.n_tokens * r.clean for r in rates) / domain_mixing.TARGET_WEIGHTS["clean"]
    for d in ("poor", "toxic"):
        assert sum(r.n_tokens * r[d] * r.rate for r in rates) == pytest.approx(domain_mixing.TARGET_WEIGHTS[d] * budget, rel=0.011)
    assert all(r.rate == 1 for r in rates if r.clean == 1)


def test_uncertain_clean_texts_stay(spark):
    # Every text may be toxic, so the target cannot be met without dropping clean ones.
    rows = [(i, 100, 0.9, 0.03, 0.07) if i % 10 else (i, 100, 0.0, 0.0, 1.0) for i in range(200)]
    rates = domain_mixing.fit_rates(spark.createDataFrame(rows, "doc_id long, n_tokens int, clean double, poor double, toxic double"), domain_mixing.TARGET_WEIGHTS)
    assert {(r.doc_id % 10 > 0, round(r.rate, 1)) for r in rates.collect()} == {(True, 1.0), (False, 0.0)}


def test_rates_above_one_repeat_texts(spark):
    docs = spark.createDataFrame([(i, "x") for i in range(4000)] + [(None, "y")], "doc_id long, text string")
    rates = spark.createDataFrame([(i, [0.0, 1.0, 2.0, 2.5][i % 4]) for i in range(4000)], "doc_id long, rate double")
    found = domain_mixing.apply_rates(docs, rates)
    assert found.columns == docs.columns
    n = {r.k: r["count"] for r in found.selectExpr("doc_id % 4 k").groupBy("k").count().collect()}
    assert (n.get(0), n[1], n[2], n[None]) == (None, 1000, 2000, 1) and 2400 < n[3] < 2600


def test_repetition_measures(docs, texts, empty):
    for row in docs.select("doc_id", quality_rules.repetition(docs["text"]).alias("m")).collect():
        text = texts[row.doc_id] or ""
        words = spaced(text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        many = {r for r in runs if runs.count(r) > 1} if len(set(runs)) < 500 else set()
        covered = {i + k for i, r in enumerate(runs) if r in many for k in range(5)}
        lines = [line for line in text.split("\n") if spaced(line)]
        assert (row.m.n_words, row.m.word_chars, row.m.n_dup_lines, row.m.n_repeat_words) == \
            (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(empty).count() == 0
