"""Personal data: patterns against plain searches, the network on held-out spellings.  All identifiers are made up."""

import hashlib
import random
import re

import numpy as np
import pytest

from panelkit.llm import character_tagger, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORDS = "the river ran past old mills where nobody had worked since spring and people said little about it".split()


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])]
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else None,
                    "card": 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), m.end(), kind))
    return out


def test_patterns_equal_plain_searches():
    rng = random.Random(4)
    pieces = ["@", ".", "-", " ", "+", "(", ")", "a", "B.", "é", "1", "25", "0004", "999", "4111", "1111", "\n", "com", "_", "10.0.0.1", "+1 (555) 010-9999", "4111 1111-1111 1111"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        expected = plain_spans(text)
        found += len(expected)
        assert personal_data.pattern_spans(text) == expected, text
    assert found > 1000


def test_patterns_on_long_runs():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "@" * 50_000, "+1" + " " * 200_000, "a@b" * 50_000):
        assert len(personal_data.pattern_spans(text)) < 50_000


def test_slopes_of_the_network():
    rng = np.random.default_rng(0)
    allowed = np.ones((4, 4), dtype=bool)
    allowed[0, 2] = False
    model = character_tagger.new_tagger(6, allowed, hidden=5)
    for name in ("enter", "recur", "leave", "bias", "follow"):
        setattr(model, name, getattr(model, name).astype(float))
    codes, tags = rng.integers(6, size=(8, 3)), np.ones((8, 3), dtype=int)
    _, found = character_tagger.slopes(model, codes, tags)
    for weights, slope in zip(model.weights, found):
        at = tuple(rng.integers(n, size=1)[0] for n in weights.shape)
        if np.isfinite(weights[at]):
            sides = []
            for step in (0.01, -0.02):
                weights[at] += step
                sides.append(character_tagger.slopes(model, codes, tags)[0])
            weights[at] += 0.01
            assert (sides[0] - sides[1]) / 0.02 == pytest.approx(slope[at], abs=1e-3)


def test_best_tags_equal_trying_all():
    model = character_tagger.new_tagger(5, np.array([[1, 1, 0], [1, 1, 1], [1, 1, 1]], dtype=bool), hidden=4, seed=3)
    model.follow += np.random.default_rng(1).normal(size=(3, 3)).astype(np.float32)
    codes = np.random.default_rng(2).integers(5, size=(6, 7))
    scores, best = model.run(codes)["scores"], model.tags(codes)
    grid = np.stack(np.meshgrid(*[range(3)] * 6, indexing="ij")).reshape(6, -1)
    for i in range(7):
        total = scores[np.arange(6)[:, None], i, grid].sum(axis=0) + model.follow[grid[:-1], grid[1:]].sum(axis=0)
        assert grid[:, total.argmax()].tolist() == best[:, i].tolist()


def prose(rng, words=12):
    return " ".join(rng.choice(WORDS) for _ in range(words)) + ". "


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    return personal_data.fit([prose(rng, 60) for _ in range(200)])


def spans_of(model, texts):
    codes, ends = personal_data.coded("".join(texts)), np.cumsum([len(t) for t in texts])
    tags = personal_data.tag_texts(model, codes, ends)
    return [personal_data.all_spans(t, tags[e - len(t) : e]) for t, e in zip(texts, ends)]


def test_network_finds_unusual_spellings(model):
    rng = np.random.default_rng(99)
    words = random.Random(2)
    texts, wanted = [], []
    for _ in range(400):
        kind, made_up = personal_data._identifier(rng)
        before = prose(words, words.randrange(40))
        texts.append(before + made_up + " " + prose(words))
        wanted.append((len(before), len(before) + len(made_up), kind))
    hits = sum(any(s["kind"] == k and s["start"] <= a + 2 and s["end"] >= b - 2 for s in found) for found, (a, b, k) in zip(spans_of(model, texts), wanted))
    assert hits / len(texts) > 0.85


def test_ordinary_texts_stay_clean(model):
    rng = np.random.default_rng(98)
    words = random.Random(3)
    texts = [prose(words, 9) + personal_data._other_number(rng) + " " + prose(words) for _ in range(400)]
    assert sum(bool(found) for found in spans_of(model, texts)) <= 4


def test_place_in_a_long_text_does_not_matter(model):
    words = random.Random(5)
    ends = [prose(words, 30) for _ in range(2)]
    made_up = "write to ann.lee (at) example.org today"
    found = set()
    for shift in range(0, 200, 7):
        text = "x " * shift + ends[0] + made_up + ends[1]
        found |= {text[s["start"] : s["end"]] for s in spans_of(model, [text])[0]}
    assert found == {"ann.lee (at) example.org"}


def test_query_columns(spark, tmp_path):
    """Odd texts, repeated rows and a clashing column; spans count code points."""
    texts = [None, "", " \n", "é中 ann@example.org, 10.0.0.1 and 4111 1111 1111 1111", "call +1 (555) 010-9999", "no data " * 4000, "300.1.1.1 a@b"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(4, texts[4], "clash")]
    spark.createDataFrame(rows, "doc_id long, text string, found string").write.parquet(f"{tmp_path}/documents.parquet")
    result = personal_data.document_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r.doc_id for r in result] == [0, 1, 2, 3, 4, 4, 5, 6]
    for r in result:
        spans = plain_spans(texts[r.doc_id] or "")
        listed = ",".join(f"{k}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], list(PLAIN).index(s[2]))))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[2] == k for s in spans) for k in PLAIN]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))
    assert result[3].spans == "email:3:18,ip:20:28,card:33:52"


def test_query_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert personal_data.document_personal_data(spark, str(tmp_path)).count() == 0
