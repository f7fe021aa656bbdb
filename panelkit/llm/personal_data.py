"""Personal data in texts: mail and network addresses, card and phone numbers.

Patterns find what is written in the usual form.  A character-level network
finds other spellings: ``ann at example dot org``, or numbers with unusual
separators.  It learns from text of the corpus in which
made-up identifiers were put at known places, so no labelled corpus is needed.

All it can find holds a digit, an @, a bracketed "at" or the word "dot".  The
network reads overlapping windows around every such place, and each character
gets its tag from the window in whose middle it lies.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import character_tagger as ct
from panelkit.llm import word_arrays as wa
from panelkit.sources.tables import table_path

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<start: int, end: int, kind: string, by_pattern: boolean>>"

#: Most texts that lend the network a passage to learn from: those with the lowest hash of their id.
MAX_TRAINING_TEXTS = 2000
TRAINING_WINDOWS = 6000
TRAINING_STEPS = 300

WINDOW = 96
STRIDE = WINDOW // 2

# ---------------------------------------------------------------- patterns

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: it would have started with the run.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) <= 255


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all identifiers in their usual form; those of different kinds may overlap."""
    digits = lambda m: "".join(_DIGIT.findall(m[0]))
    found = [(*span, "email") for span in _emails(text)]
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(map(_byte, m[0].split(".")))]
    found += [(*m.span(), "card") for m in _CARD.finditer(text) if 14 <= len(d := digits(m)) <= 19 and luhn(d)]
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return found


# ---------------------------------------------------------------- characters and tags

_OUTSIDE, _DIGIT_CODE, _LETTER = 0, 1, 2  # letters a to z follow
_AT, _BEYOND, _SPACE, _SIGN = 28, 29, 30, 31  # then the other signs of ASCII
_SIGNS = [chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "@"]
CODES = np.full(129, _SPACE, dtype=np.uint8)
CODES[128] = _BEYOND
for _c in range(33, 127):
    _char = chr(_c).lower()
    CODES[_c] = _DIGIT_CODE if _char.isdigit() else _LETTER + ord(_char) - 97 if _char.isalpha() else _AT if _char == "@" else _SIGN + _SIGNS.index(_char)
CHARACTERS = _SIGN + len(_SIGNS)

#: Tags: 0 outside, then for each kind its first character and the others.
ALLOWED = np.array([[b == 0 or b % 2 == 1 or a in (b - 1, b) for b in range(2 * len(KINDS) + 1)] for a in range(2 * len(KINDS) + 1)])


def coded(text: str) -> np.ndarray:
    return CODES[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32), 128)]


def _word(codes: np.ndarray, word: str) -> np.ndarray:
    """Where a word stands alone."""
    letters = (codes >= _LETTER) & (codes < _AT) | (codes == _BEYOND)
    inner = np.pad(codes, (1, len(word) + 1))
    free = ~np.pad(letters, (1, len(word) + 1))
    n = len(codes)
    here = free[:n] & free[len(word) + 1 : n + len(word) + 1]
    for i, c in enumerate(word):
        here &= inner[i + 1 : i + 1 + n] == _LETTER + ord(c) - 97
    return here


def triggers(codes: np.ndarray) -> np.ndarray:
    """Places of which every span that the network can find holds one."""
    at = np.flatnonzero(_word(codes, "at"))
    brackets = np.isin(codes, [_SIGN + _SIGNS.index(c) for c in "([{<"])
    at = at[brackets[np.maximum(at - 1, 0)] | brackets[np.maximum(at - 2, 0)]]
    return np.unique(np.concatenate([np.flatnonzero((codes == _DIGIT_CODE) | (codes == _AT) | _word(codes, "dot")), at]))


# ---------------------------------------------------------------- made-up examples

def _identifier(rng: np.random.Generator) -> tuple[str, str]:
    """(kind, text) of an invented identifier, in usual and unusual spellings."""
    pick = lambda *options: options[rng.integers(len(options))]
    digits = lambda n: "".join(map(str, rng.integers(10, size=n)))
    letters = lambda a, b: "".join(chr(97 + c) for c in rng.integers(26, size=rng.integers(a, b)))
    kind = pick(*KINDS)
    if kind == "email":
        name = letters(2, 9) + pick("", "", "." + letters(2, 9), "_" + letters(1, 6), "." + digits(2), digits(2))
        host, end = letters(2, 10) + pick("", "", digits(1), "-" + letters(2, 6)), pick("com", "org", "net", "de", "fr", "es", "co.uk", "edu", "info")
        at, dot = pick(("@", "."), ("@", "."), (" @ ", "."), (" (at) ", "."), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" at ", " dot "), (" at ", " dot "), ("[at]", "."))
        text = name + at + pick("", "", "mail" + dot) + host + dot + end.replace(".", dot)
        text = text.upper() if rng.random() < 0.1 else text.title() if rng.random() < 0.05 else text
    elif kind == "ip":
        text = pick(".", ".", "[.]", " . ", "(.)").join(str(n) for n in rng.integers(256, size=4))
    elif kind == "card":
        groups = pick((4, 4, 4, 4), (4, 4, 4, 4), (4, 6, 5))
        number = digits(sum(groups) - 1)
        number += next(d for d in "0123456789" if luhn(number + d))
        cuts = np.cumsum([0, *groups])
        text = pick("", "", "", " ", "-", ".", "/", "_", "  ", " - ").join(number[a:b] for a, b in zip(cuts[:-1], cuts[1:]))
    else:
        area, mid, last = digits(3), digits(3), digits(4)
        text = pick("+1 ", "+44 ", "+49 ", "001 ", "0049 ", "1-", "", "") + pick(
            f"({area}) {mid}-{last}", f"({area}) {mid} {last}", f"{area}-{mid}-{last}", f"{area}.{mid}.{last}", f"{area} {mid} {last}", f"{area}/{mid}{last}", f"({area}){mid}-{last}")
    return kind, text


def _other_number(rng: np.random.Generator) -> str:
    """Text with digits or signs that is nobody's personal data."""
    pick = lambda *options: options[rng.integers(len(options))]
    n = lambda top: str(rng.integers(top))
    hexed = "".join("0123456789abcdef"[c] for c in rng.integers(16, size=pick(8, 16, 32, 40, 40, 64)))
    return pick(
        str(rng.integers(1900, 2040)), f"{n(10)}.{n(10)}", f"{n(10)}.{n(20)}.{n(10)}", f"${n(1000)}.{rng.integers(10, 100)}", f"{n(1000)},{rng.integers(100, 1000)}",
        f"{n(24)}:{rng.integers(10, 60)}", f"20{rng.integers(10, 40)}-0{rng.integers(1, 10)}-{rng.integers(10, 29)}", f"{n(29)}/{n(13)}/20{rng.integers(10, 40)}", f'"{hexed}"', hexed, hexed,
        f"{n(100)}%", n(10), n(100), n(100_000), f"{n(50)}-{n(90)}", f"[{n(90)}]", f"({n(20)})", f"20{rng.integers(10, 40)}-1{n(3)}-{rng.integers(10, 29)}T{rng.integers(10, 24)}:{rng.integers(10, 60)}:00Z",
        "(at home)", "a dot on the map", "[at last]", "the dot", "@", "@home", f"{n(10)}e-{n(10)}", f"No. {n(10_000_000)}", f"{n(100)} x {n(100)}", f"{n(10**9)}", f"{n(10**9)}{n(10**9)}{n(10**9)}{n(10**9)}")


def examples(passages: list[str], n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows of characters and their tags (place, window): passages with identifiers and other numbers put in."""
    rng = np.random.default_rng(seed)
    passages = [p for p in passages if p] or ["the quick brown fox jumps over the lazy dog. "]
    codes, tags = np.zeros((WINDOW, n), dtype=np.uint8), np.zeros((WINDOW, n), dtype=np.int64)
    for i in range(n):
        parts: list[tuple[str, int]] = []
        for _ in range(4):
            passage = passages[rng.integers(len(passages))]
            at = rng.integers(max(1, len(passage) - 40))
            parts.append((passage[at : at + rng.integers(3, 70)], 0))
            edge = rng.choice([" ", " ", " ", ", ", ": ", " | ", "\n", "!! ", ""])
            kind, text = _identifier(rng) if rng.random() < 0.55 else (None, _other_number(rng))
            parts += [(edge or " ", 0), (text, 2 * KINDS.index(kind) + 1 if kind else 0), (edge[::-1] or ".", 0)]
        text = "".join(t for t, _ in parts)
        line = np.concatenate([np.full(len(t), tag + (tag > 0)) for t, tag in parts])
        first = np.cumsum([0, *[len(t) for t, _ in parts[:-1]]])
        for at, (t, tag) in zip(first, parts):
            if tag and t:
                line[at] = tag
        start = int(rng.integers(-STRIDE, max(1, len(text) - STRIDE)))
        a, b = max(start, 0), min(start + WINDOW, len(text))
        codes[a - start : b - start, i], tags[a - start : b - start, i] = coded(text[a:b]), line[a:b]
    return codes, tags


def fit(passages: list[str], steps: int = TRAINING_STEPS, windows: int = TRAINING_WINDOWS) -> ct.Tagger:
    """Train the network on passages of ordinary text without digits."""
    model = ct.new_tagger(CHARACTERS, ALLOWED)
    ct.train(model, *examples(passages, windows), steps)
    return model


# ---------------------------------------------------------------- whole texts

def tag_texts(model: ct.Tagger, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A tag for every character of several texts that follow each other and end at ``ends``."""
    tags = np.zeros(len(codes), dtype=np.int8)
    places = triggers(codes)
    text = np.searchsorted(ends, places, side="right")
    begin = np.append(0, ends)
    middle = (places - begin[text] - STRIDE // 2) // STRIDE  # of the windows whose middles tile the text
    wanted = np.unique(np.concatenate([np.stack([text, middle + d], axis=1) for d in (-1, 0, 1)]), axis=0)
    for at in range(0, len(wanted), 512):
        text, window = wanted[at : at + 512].T
        place = begin[text] + window * STRIDE + np.arange(WINDOW)[:, None]
        inside = (place >= begin[text]) & (place < begin[text + 1])
        found = model.tags(np.where(inside, codes[np.clip(place, 0, len(codes) - 1)], _OUTSIDE))
        inner = inside & (np.arange(WINDOW)[:, None] >= STRIDE // 2) & (np.arange(WINDOW)[:, None] < STRIDE // 2 + STRIDE)
        tags[place[inner]] = found[inner]
    return tags


_AT_SIGN = re.compile(r"\s*[(\[{<]?\s*(?:@|\bat\b)", re.IGNORECASE)


def _plausible(kind: str, text: str) -> bool:
    """Whether what the network found can be of its kind: card numbers need their check digit, too."""
    digits = "".join(_DIGIT.findall(text))
    if kind == "email":
        return bool(re.search(r"@|\bat\b", text, re.I) and re.search(r"\.|\bdot\b", text, re.I))
    if kind == "ip":
        return len(numbers := re.findall("[0-9]+", text)) == 4 and all(map(_byte, numbers))
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _network_spans(text: str, tags: np.ndarray) -> Iterator[tuple[int, int, str]]:
    """Runs of one kind that can be an identifier of it."""
    kind = (tags + 1) // 2
    edges = np.flatnonzero(np.diff(kind, prepend=0, append=0) != 0)
    cuts = np.union1d(edges, np.flatnonzero((tags % 2 == 1) & (kind > 0)))
    for start, end in zip(cuts, [*cuts[1:], len(text)]):
        if kind[start : start + 1].any():
            inner = text[start:end].strip(" \t\n\r,;:|!")
            start, name = int(start) + text[start:end].find(inner), KINDS[kind[start] - 1]
            if name == "email" and (at := _AT_SIGN.search(inner)):
                extra = re.search(r"\S*\Z", inner[: at.start()]).start()  # the name is one word
                start, inner = start + extra, inner[extra:]
            if _plausible(name, inner):
                yield start, start + len(inner), name


def all_spans(text: str, tags: np.ndarray) -> list[dict]:
    """What the patterns find, and what only the network finds beside it."""
    spans = [(*s, True) for s in pattern_spans(text)]
    taken = np.zeros(len(text) + 1, dtype=bool)
    for start, end, *_ in spans:
        taken[start:end] = True
    spans += [(*s, False) for s in _network_spans(text, tags) if not taken[s[0] : s[1]].any()]
    return [dict(zip(("start", "end", "kind", "by_pattern"), s)) for s in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))]


def span_finder(model: ct.Tagger) -> Callable[[Column], Column]:
    """A function of a text column that returns its personal data.

    An array of ``start``, ``end`` (code points, end exclusive), ``kind`` and
    ``by_pattern``, in order.  Empty for null and empty texts.
    """

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for data, offsets in wa.slices(texts):
            some = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
            codes, ends = coded("".join(some)), np.cumsum([len(t) for t in some])
            tags = tag_texts(model, codes, ends)
            marked = np.unique(np.searchsorted(ends, np.flatnonzero((codes == _DIGIT_CODE) | (codes == _AT) | (tags > 0)), side="right"))
            found: list[list[dict]] = [[] for _ in some]
            for i in marked:
                found[i] = all_spans(some[i], tags[ends[i] - len(some[i]) : ends[i]])
            out += found
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("by_pattern", pa.bool_())]))
        return pa.array(out, kind)

    return find


def train(docs: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> ct.Tagger:
    """Fit the network on one passage from each of at most ``max_texts`` documents (``doc_id``, ``text``)."""
    # About twice as many as needed have a hash below this bound, so few rows are sorted however large the table is.
    bound = min(1.0, 2 * max_texts / max(docs.count(), 1)) * (1 << 30)
    place = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - 400, F.lit(1)))
    chosen = docs.where((F.length("text") > 0) & (F.xxhash64("doc_id").bitwiseAND((1 << 30) - 1) < bound)) \
        .select(F.xxhash64("doc_id").alias("order"), F.substring("text", place.cast("int"), F.lit(400)).alias("passage"))
    passages = chosen.orderBy("order", "passage").limit(max_texts).where(~F.col("passage").rlike("[0-9@]"))
    return fit(sorted(r.passage for r in passages.collect()))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document.

    The counts and ``base_sha256`` are of what the patterns find; ``spans`` also
    has what the network adds, as ``kind:start:end`` with commas between.
    """
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = docs.select("doc_id", span_finder(train(docs))(F.col("text")).alias("found"))
    by_pattern = F.filter("found", lambda s: s["by_pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in KINDS], F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
