"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the
product of their vectors, each rolled by its place in the run; a text is the
sum of its runs, and so is a language.  A text has the language whose sum
points most nearly the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from panelkit.sources.tables import table_path

DIMENSIONS = 1024
#: Letters share this many vectors: 0 is any run of other characters, 1 to 26
#: are a to z, and the rest go to letters beyond ASCII by their code point.
LETTERS = 64
UNKNOWN = "und"

_VECTORS = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), (LETTERS, DIMENSIONS))
_PLACES = [np.roll(_VECTORS, 2 - i, axis=1) for i in range(3)]
_RESULT = StructType().add("lang", StringType()).add("score", DoubleType())
_RUNS = StructType().add("lang", StringType()).add("run", LongType()).add("n", LongType())


def letter_runs(text: str) -> np.ndarray:
    """Numbers of all three-letter runs of a text, in lower case, with a gap between words."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    ascii_letter = (points >= 97) & (points <= 122)
    other = points >= 0xAA
    if other.any():
        kinds = {p: chr(p).isalpha() for p in np.unique(points[other])}
        other[other] = [kinds[p] for p in points[other]]
    codes = np.where(ascii_letter, points - 96, np.where(other, 27 + points % (LETTERS - 27), 0)).astype(np.int64)
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[1:][(codes[1:] != 0) | (codes[:-1] != 0)]
    codes = np.concatenate([[0], codes])
    return (codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:] if codes.any() else codes[:0]


def bundle(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the vectors of letter runs."""
    total = np.zeros(DIMENSIONS, dtype=np.float32)
    for at in range(0, len(runs), 4096):
        part = runs[at : at + 4096]
        bound = _PLACES[0][part // LETTERS**2] * _PLACES[1][part // LETTERS % LETTERS] * _PLACES[2][part % LETTERS]
        total += counts[at : at + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total


@dataclass
class Profiles:
    """Languages and their vectors, of length 1."""

    languages: list[str]
    vectors: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float]:
        """Language and its cosine (at least 0); ``und`` and 0 where there is no letter or no language."""
        runs = letter_runs(text or "")
        if not len(runs) or not self.languages:
            return UNKNOWN, 0.0
        vector = bundle(*np.unique(runs, return_counts=True))
        cosines = self.vectors @ vector / max(float(np.linalg.norm(vector)), 1e-9)
        best = int(cosines.argmax())
        return self.languages[best], float(np.clip(cosines[best], 0, 1))


def learn(docs: DataFrame) -> Profiles:
    """Language vectors from all rows with a ``text`` and a ``lang``.

    Letter runs are counted per language by Spark; what reaches the driver is
    one count for each run of a language, at most LETTERS ** 3 of them.
    """

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                total = totals.setdefault(lang.as_py(), np.zeros(LETTERS**3, dtype=np.int64))
                runs, counts = np.unique(letter_runs(text.as_py()), return_counts=True)
                total[runs] += counts
        for lang, total in totals.items():
            runs = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), pa.array(runs), pa.array(total[runs])], names=_RUNS.names)

    rows = docs.select("text", "lang").dropna().mapInArrow(count, _RUNS).groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(pc.unique(rows["lang"]).to_pylist())
    vectors = np.zeros((len(languages), DIMENSIONS), dtype=np.float32)
    lang, run, n = rows["lang"].to_numpy(), rows["run"].to_numpy(), rows["n"].to_numpy()
    for i, language in enumerate(languages):
        own = lang == language
        vector = bundle(run[own], n[own])
        vectors[i] = vector / max(float(np.linalg.norm(vector)), 1e-9)
    return Profiles(languages, vectors)


def language(profiles: Profiles, text: Column) -> Column:
    """Struct of the language of a text and its cosine with that language's profile."""

    @F.arrow_udf(_RESULT)
    def identify(texts: pa.Array) -> pa.Array:
        found = [profiles.identify(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], names=_RESULT.names)

    return identify(text)


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    docs = spark.read.parquet(table_path(root, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(profiles, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
