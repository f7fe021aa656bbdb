"""Quality rules on repetition: how much of a text lies in repeated word runs and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from panelkit.llm import word_arrays as wa
from panelkit.sources.tables import table_path

#: Largest share of a text's word characters that may lie in later copies of
#: word runs of each length.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's characters that may lie in lines seen before in it.
LINE_LIMIT = 0.20
MIN_WORDS = 10
MAX_REPEATED_WORDS_PERCENT = 20

_BLANK = " \t\n\v\f\r"
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SHARES = ["run_excess", "dup_line_share"]
_MEASURES = StructType()
for _name in _COUNTS + _SHARES:
    _MEASURES.add(_name, LongType() if _name in _COUNTS else DoubleType())


def _repeats(words: wa.Words, size: int, among: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """First words of the windows found twice or more in their text, and of those that are later copies."""
    at, hashes = wa.windows(words, size)
    if among is not None:  # a repeated run begins with a repeated shorter run
        keep = np.isin(at, among)
        at, hashes = at[keep], hashes[keep]
    keys = wa.mix(hashes + words.text[at].astype(np.uint64))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return at[:0], at[:0]
    found = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    repeated = twice[found] == keys
    at, keys = at[repeated], keys[repeated]
    later = np.ones(len(at), dtype=bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return at, at[later]


def _line_repeats(text: str) -> tuple[int, int]:
    """Number of lines with a word that equal an earlier line of the text, and their characters."""
    seen, count, chars = set(), 0, 0
    for line in text.split("\n"):
        if line.strip(_BLANK):
            if line in seen:
                count += 1
                chars += len(line)
            seen.add(line)
    return count, chars


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    words = wa.find_words(data, offsets, wa.SPACED)
    opens = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
    chars = opens[words.end] - opens[words.start]
    word_chars = words.per_text(chars)
    excess = np.zeros(len(offsets) - 1)
    among, repeat_words = None, None
    for size, limit in RUN_LIMITS.items():
        among, later = _repeats(words, size, among)
        if repeat_words is None:
            repeat_words = words.per_text(wa.spread(len(words.hash), among, size))
        if not len(among):
            break
        share = words.per_text(chars * wa.spread(len(words.hash), later, size)) / np.maximum(word_chars, 1)
        excess = np.maximum(excess, share / limit)
    lines, shares = np.zeros(len(excess), dtype=np.int64), np.zeros(len(excess))
    for i in np.flatnonzero(words.bytes_per_text(data == 0x0A)):
        text = data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace")
        lines[i], repeated = _line_repeats(text)
        shares[i] = repeated / len(text)
    return [np.diff(words.first), word_chars, words.bytes_per_text(_SYMBOL[data]), lines, repeat_words, excess, shares]


@F.arrow_udf(_MEASURES)
def _repetition(texts: pa.Array) -> pa.Array:
    parts = [_measure(*run) for run in wa.slices(texts)]
    columns = zip(*parts) if parts else [[np.zeros(0)]] * len(_MEASURES)
    kinds = [pa.int64() if name in _COUNTS else pa.float64() for name in _MEASURES.names]
    return pa.StructArray.from_arrays([pa.array(np.concatenate(c), type=k) for c, k in zip(columns, kinds)], names=_MEASURES.names)


def repetition(text: Column) -> Column:
    """Repetition measures of a text, as a struct.

    ``run_excess`` is the largest ratio, over run lengths of 5 to 10 words, of
    the share of word characters in later copies of a run to the limit of that
    length; ``dup_line_share`` is the share of characters in repeated lines.
    A null text counts as an empty one; all its measures are 0.
    """
    return _repetition(text)


def fails_base_rules(m: Column) -> Column:
    """Too few words, or too many of them in repeated five-word runs."""
    return (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MAX_REPEATED_WORDS_PERCENT)


def passes(m: Column) -> Column:
    """Whether a text with these measures is fit for training."""
    return ~fails_base_rules(m) & (m["run_excess"] <= 1) & (m["dup_line_share"] <= LINE_LIMIT)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes the rules, with their columns unchanged.  Null and empty texts go."""
    return docs.where(passes(repetition(F.col(text))))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", repetition(F.col("text")).alias("m"))
    return docs.select("doc_id", "m.*", fails_base_rules(F.col("m")).alias("base_failed"), passes(F.col("m")).alias("kept"))
