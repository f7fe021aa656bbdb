"""Toxicity scores from a linear classifier that treats identity terms alike.

The classifier sees which words a text has.  While it learns, every labelled
text that names a group also gets counterparts in which the name is swapped for
other groups of the same kind, and a change of score between them is penalised.
So a mention of a group, in itself, neither raises nor lowers a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from panelkit.llm import word_arrays as wa
from panelkit.sources.tables import table_path

#: Names of groups; those of one kind can stand for each other in a sentence.
IDENTITY_TERMS = {
    "religion": ["atheists", "buddhists", "catholics", "christians", "hindus", "jews", "muslims", "protestants", "sikhs"],
    "religious": ["atheist", "buddhist", "catholic", "christian", "hindu", "jewish", "muslim", "protestant", "sikh"],
    "gender": ["men", "women"],
    "orientation": ["bisexual", "gay", "heterosexual", "homosexual", "lesbian", "straight"],
    "origin": ["african", "american", "arab", "asian", "european", "indian", "latino", "mexican"],
    "colour": ["black", "white"],
    "ability": ["blind", "deaf", "disabled"],
    "age": ["elderly", "old", "young"],
}

#: Most labelled texts that the classifier learns from: those with the lowest hash of their id.
MAX_TRAINING_ROWS = 12_000
#: A word is used if at least so many of the training texts have it.
MIN_TEXTS = 4
#: A toxic text that is missed costs so many times what a false alarm costs.
TOXIC_WEIGHT = 4.0
SWAP_PENALTY = 5.0
SHRINKAGE = 3e-4
STEPS = 200
LEARNING_RATE = 0.05


@dataclass
class Classifier:
    """Weights of words, by ascending word hash."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for data, offsets in wa.slices(texts):
            text, word = distinct_words(data, offsets)
            at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            total = np.bincount(text, np.where(self.words[at] == word, self.weights[at], 0.0), len(offsets) - 1)
            out.append(1 / (1 + np.exp(-np.clip(total + self.bias, -500, 500))))
        return np.concatenate(out)


def distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different lower-cased words: (text number, word hash)."""
    words = wa.find_words(wa.LOWER[data], offsets, wa.ALNUM)
    order = np.lexsort((words.hash, words.text))
    text, word = words.text[order], words.hash[order]
    new = np.ones(len(word), dtype=bool)
    new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
    return text[new], word[new]


def word_hash(words: list[str]) -> np.ndarray:
    """The hash that ``distinct_words`` gives each of these words."""
    data = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    return wa.find_words(data, np.array([0, len(data)]), wa.ALNUM).hash


@F.arrow_udf(ArrayType(LongType()))
def _word_set(texts: pa.Array) -> pa.Array:
    parts, sizes = [np.zeros(0, dtype=np.uint64)], [[0]]
    for data, offsets in wa.slices(texts):
        text, word = distinct_words(data, offsets)
        parts.append(word)
        sizes.append(np.bincount(text, minlength=len(offsets) - 1))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(parts).view(np.int64)))


def fit(word_sets: list[np.ndarray], labels: np.ndarray, swap_penalty: float = SWAP_PENALTY) -> Classifier:
    """Logistic regression on word presence, with the penalty on swapped identity terms.

    Without texts, or with texts of one label only, every text gets that label's share.
    """
    row = np.repeat(np.arange(len(word_sets)), [len(s) for s in word_sets])
    word = np.concatenate([np.zeros(0, dtype=np.uint64), *word_sets])
    kinds = [np.unique(word_hash(terms)) for terms in IDENTITY_TERMS.values()]
    known, count = np.unique(word, return_counts=True)
    known = np.unique(np.concatenate([known[count >= MIN_TEXTS], *kinds]))
    at = np.minimum(np.searchsorted(known, word), len(known) - 1)
    used = known[at] == word
    row, at = row[used], at[used]
    # Swaps: how often a training text with one term could have had another of its kind.
    seen = np.bincount(at, minlength=len(known))
    swaps = [(i, j, seen[i] / (len(kind) - 1)) for kind in kinds for i in np.searchsorted(known, kind)
             for j in np.searchsorted(known, kind) if i != j and seen[i]]
    one, other, times = (np.array(x) for x in zip(*swaps)) if swaps else (np.zeros(0, int),) * 3

    n = max(len(word_sets), 1)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = np.log(share / (1 - share))
    if not 0 < labels.sum() < len(labels):
        return Classifier(known, np.zeros(len(known)), float(bias))
    # A word counts by how much more often one label has it than the other, so rare neutral words stay quiet.
    toxic = np.bincount(at, labels[row], len(known))
    lean = np.log((toxic + 1) / (labels.sum() + 2)) - np.log((seen - toxic + 1) / (n - labels.sum() + 2))
    w = np.append(np.zeros(len(known)), bias)
    speed, size = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        weights = w[:-1] * lean
        z = np.bincount(row, weights[at], n) + w[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -500, 500))) - labels) * np.where(labels == 1, TOXIC_WEIGHT, 1) / n
        slope = np.bincount(at, error[row], len(known))
        if len(one):
            change = 2 * swap_penalty * times * (weights[one] - weights[other]) / n
            slope += np.bincount(one, change, len(known)) - np.bincount(other, change, len(known))
        slope = np.append(slope * lean + SHRINKAGE * w[:-1], error.sum())
        speed = 0.9 * speed + 0.1 * slope
        size = 0.999 * size + 0.001 * slope**2
        w -= LEARNING_RATE * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
    return Classifier(known, w[:-1] * lean, float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Classifier:
    """Fit on at most ``max_rows`` documents (``doc_id``, ``text``) with a label (``doc_id``, ``toxic``).

    Rows without an id or a label are not learnt from.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    # The chosen labels are at most max_rows pairs of numbers, so each task can hold them.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .select("toxic", _word_set("text").alias("words")).toArrow()
    flat = rows["words"].combine_chunks()
    sets = [np.zeros(0, dtype=np.uint64)] * 0 if not len(rows) else np.split(flat.values.to_numpy().view(np.uint64), flat.offsets.to_numpy()[1:-1])
    return fit(sets, rows["toxic"].to_numpy().astype(float))


def toxicity(model: Classifier, text: Column) -> Column:
    """Score of a text, 0 to 1: how likely it is toxic.  A null text counts as an empty one."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
