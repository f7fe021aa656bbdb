"""Finds benchmark passages in texts: runs of 13 words that stand in a benchmark item too.

Every run of an item is looked up by its rarest word alone.  Where a text has
that word, the run could only begin at one place; if it fits into the text there,
its words are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from panelkit.llm import word_arrays as wa
from panelkit.sources.tables import table_path

WINDOW_WORDS = 13
#: A text is contaminated if at least one word in so many lies in a benchmark passage.
CONTAMINATED_ONE_IN = 20
#: A benchmark is looked up in blocks of about so many words, each of which a task can hold.
BLOCK_WORDS = 1 << 20
#: Places that are compared at once.
_COMPARED = 1 << 18

_ITEM = StructType().add("item_id", StringType()).add("words", ArrayType(LongType()))
_COUNT = StructType().add("word", LongType()).add("n", LongType())
_FOUND = StructType().add("n_words", LongType()).add("hit", ArrayType(LongType())).add("items", ArrayType(StringType()))


def _item_words(items: DataFrame) -> DataFrame:
    def split(batches):
        for batch in batches:
            words = [wa.find_words(wa.LOWER[data], offsets, wa.ALNUM).hash.view(np.int64) for text in batch["text"]
                     for data, offsets in wa.slices(pa.array([text.as_py()], pa.string()))]
            yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(words, pa.list_(pa.int64()))], names=_ITEM.names)

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna().distinct().mapInArrow(split, _ITEM).where(F.size("words") > 0)


def _corpus_counts(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each of these words (ascending hashes) stands in the texts."""

    def count(batches):
        total = np.zeros(len(words), dtype=np.int64)
        for batch in batches:
            for data, offsets in wa.slices(batch["text"]):
                found = wa.find_words(wa.LOWER[data], offsets, wa.ALNUM).hash
                at = np.minimum(np.searchsorted(words, found), len(words) - 1)
                total += np.bincount(at[words[at] == found], minlength=len(words))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=_COUNT.names)

    out = np.zeros(len(words), dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, _COUNT).groupBy("word").agg(F.sum("n").alias("n")).collect():
        out[row.word] = row.n
    return out


def _index(docs: DataFrame, items: list) -> tuple:
    """Runs of a block of items by their rarest word: (word, its place in the run, run length, run start, all words, item of each run, item ids)."""
    words = np.concatenate([np.asarray(r.words, dtype=np.int64) for r in items]).view(np.uint64)
    known, at = np.unique(words, return_inverse=True)
    rarity = _corpus_counts(docs, known)[at]
    start, size, item, begin = [], [], [], 0
    for number, row in enumerate(items):
        length = min(WINDOW_WORDS, len(row.words))
        runs = np.arange(begin, begin + len(row.words) - length + 1)
        start.append(runs)
        size.append(np.full(len(runs), length))
        item.append(np.full(len(runs), number))
        begin += len(row.words)
    start, size, item = np.concatenate(start), np.concatenate(size), np.concatenate(item)
    place = np.arange(WINDOW_WORDS)
    inside = place < size[:, None]
    cost = np.where(inside, rarity[np.minimum(start[:, None] + place, len(words) - 1)], np.iinfo(np.int64).max)
    rarest = cost.argmin(axis=1)
    order = np.argsort(words[start + rarest], kind="stable")
    key = words[start + rarest][order]
    return key, rarest[order], size[order], start[order], words, item[order], np.array([r.item_id for r in items], dtype=object)


def _matches(words: wa.Words, index: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs that stand in the texts: their first word there, their length and their item."""
    key, rarest, size, start, item_words, item, _ = index
    low = np.searchsorted(key, words.hash)
    at = np.flatnonzero(key[np.minimum(low, len(key) - 1)] == words.hash)
    low = low[at]
    many = np.searchsorted(key, words.hash[at], side="right") - low
    found = [(np.zeros(0, dtype=np.int64),) * 3]
    ends = np.cumsum(many)
    begin = 0
    while begin < len(at):
        to = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + _COMPARED, side="right")))
        n = many[begin:to]
        run = np.repeat(low[begin:to] - np.cumsum(n) + n, n) + np.arange(n.sum())
        word = np.repeat(at[begin:to], n)
        first = word - rarest[run]
        fits = (first >= words.first[words.text[word]]) & (first + size[run] <= words.first[words.text[word] + 1])
        first, run = first[fits], run[fits]
        for i in range(WINDOW_WORDS):
            same = (i >= size[run]) | (words.hash[np.minimum(first + i, len(words.hash) - 1)] == item_words[np.minimum(start[run] + i, len(item_words) - 1)])
            first, run = first[same], run[same]
        found.append((first, size[run], item[run]))
        begin = to
    return tuple(np.concatenate(x) for x in zip(*found))


def _passages(text: Column, index) -> Column:
    """Struct of the number of words of a text, the numbers of those in benchmark runs, and the items of these runs."""

    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        counts, hits, hit_sizes, items, item_sizes = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(1, int)], [np.zeros(0, dtype=object)], [np.zeros(1, int)]
        names = index.value[-1]
        for data, offsets in wa.slices(texts):
            words = wa.find_words(wa.LOWER[data], offsets, wa.ALNUM)
            counts.append(np.diff(words.first))
            first, size, item = _matches(words, index.value)
            hit = np.unique(np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum()))
            hits.append(hit - words.first[words.text[hit]])
            hit_sizes.append(np.bincount(words.text[hit], minlength=len(offsets) - 1))
            pairs = np.unique(words.text[first] * len(names) + item)
            items.append(names[pairs % len(names)])
            item_sizes.append(np.bincount(pairs // len(names), minlength=len(offsets) - 1))
        lists = [pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(values), kind))
                 for sizes, values, kind in ((hit_sizes, hits, pa.int64()), (item_sizes, items, pa.string()))]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts), pa.int64()), *lists], names=_FOUND.names)

    return find(text)


def find_passages(docs: DataFrame, benchmark: DataFrame, column: str = "passages") -> DataFrame:
    """``docs`` with a struct: ``n_words`` of the text, ``hit`` (numbers of the words in benchmark passages) and ``items``.

    ``benchmark`` has ``item_id`` and ``text``.  An item of fewer than 13 words
    counts as a whole; one without words, id or text is ignored.  A null text
    has no words.  A column named as ``column`` is replaced.
    """
    items = _item_words(benchmark)
    size = items.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = -(-size // BLOCK_WORDS)
    context, found = docs.sparkSession.sparkContext, []
    for block in range(max(blocks, 1)):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1))) == block).collect()
        index = _index(docs, own) if own else (np.zeros(1, np.uint64), *[np.zeros(1, int)] * 3, np.zeros(1, np.uint64), np.zeros(1, int), np.array([""], dtype=object))
        found.append(_passages(F.col("text"), context.broadcast(index)))
    names = [f"{column}_{i}" for i in range(len(found))]
    docs = docs.drop(column).withColumns(dict(zip(names, found)))
    merged = [F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(n)[part] for n in names))))).alias(part) for part in ("hit", "items")]
    return docs.withColumn(column, F.struct(F.col(names[0])["n_words"].alias("n_words"), *merged)).drop(*names)


def is_contaminated(passages: Column) -> Column:
    hit = F.size(passages["hit"])
    return (hit > 0) & (hit * CONTAMINATED_ONE_IN >= passages["n_words"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` of which less than one word in 20 lies in a benchmark passage."""
    found = find_passages(docs, benchmark, "benchmark_passages")
    return found.where(~is_contaminated(F.col("benchmark_passages"))).select(*docs.columns)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in every document, and how many of its words they cover."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(table_path(root, "benchmark")))
    p = F.col("passages")
    return found.select(
        "doc_id", p["n_words"].alias("n_words"), F.size(p["hit"]).cast("long").alias("n_hit"), F.size(p["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(p["items"], ","), 256).alias("items_sha256"), is_contaminated(p).alias("contaminated"))
