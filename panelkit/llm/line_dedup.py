"""Removal of passages of three or more lines or sentences, or a long one, that stood in an earlier text, or earlier in the same one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import materialize
from panelkit.sources.tables import table_path

#: Lines or sentences that have to be the same in a row.
WINDOW_PARTS = 3
#: Three in a row that do not stand on three lines count from so many characters on: shorter ones are mere phrases.
MIN_CHARS = 60
#: A sentence this long, some fifty words, counts alone.
LONG_CHARS = 300
#: A part ends after a line end or a sign that can end a sentence.  Abbreviations make short parts, which hardly ever reach MIN_CHARS.
PART_END = r"(?<=[\n.!?。！？])"


def _parts(text: Column) -> Column:
    return F.split(text, PART_END)


def _inner(part: Column) -> Column:
    """A part without white space around it."""
    return F.btrim(part, F.lit(" \n\r\t"))


def line_windows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``first``, ``last`` and ``hash`` of every three parts in a row, and of every long one.

    ``first`` and ``last`` are numbers of parts in the text.  Parts of white
    space do not count, and white space around parts does not matter.
    """
    split = docs.where("doc_id is not null and text is not null").select("doc_id", _parts(F.col("text")).alias("parts"))
    # Each part is hashed once; windows combine these numbers.
    described = F.transform(F.transform("parts", _inner), lambda part, i: F.struct(
        i.alias("i"), F.xxhash64(part).alias("hash"), F.length(part).alias("chars"), ((i == 0) | F.get("parts", i - 1).endswith("\n")).alias("new_line")))
    full = split.select("doc_id", F.filter(described, lambda x: x["chars"] > 0).alias("p"))
    at = lambda i, k: F.get("p", i + k)

    def window(x: Column, i: Column) -> Column:
        three = [x, at(i, 1), at(i, 2)]
        counts = (sum((y["chars"] for y in three), F.lit(0)) >= MIN_CHARS) | (three[1]["new_line"] & three[2]["new_line"])
        return F.when(counts, F.struct(x["i"].alias("first"), three[2]["i"].alias("last"), F.xxhash64(*(y["hash"] for y in three)).alias("hash")))

    long = F.transform(F.filter("p", lambda x: x["chars"] >= LONG_CHARS), lambda x: F.struct(x["i"].alias("first"), x["i"].alias("last"), x["hash"].alias("hash")))
    return full.select("doc_id", F.inline(F.array_compact(F.concat(F.transform("p", window), long))))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``covered``: the numbers of the parts to remove, in order, for each text that has any.

    Of all windows with the same parts the first stays, by ``doc_id`` and place,
    with all its parts, also where a later one overlaps it.  Overlapping
    windows merge, so a longer passage goes as a whole.
    """
    windows = materialize(line_windows(docs))
    place = F.struct("doc_id", "first", "last")
    kept = windows.groupBy("hash").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = windows.join(kept, "hash").where(place > F.col("kept"))
    start = F.when(F.col("kept.doc_id") == F.col("doc_id"), F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first"))
    ranges = later.select("doc_id", start.alias("first"), "last").where("first <= last").distinct()
    parts = F.flatten(F.transform(F.collect_list(F.struct("first", "last")), lambda r: F.sequence(r["first"], r["last"])))
    return ranges.groupBy("doc_id").agg(F.array_sort(F.array_distinct(parts)).alias("covered"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``, and ``n_removed``, the number of lines or sentences cut.

    A null text stays null, and one of fewer than three parts as it is, unless they are long; a text
    of which all is repeated becomes empty.  Rows with the same ``doc_id`` lose
    the same parts; rows without one stay as they are and do not count as earlier.
    """
    parts, gone = _parts(F.col("text")), F.col("_gone")
    next_to = lambda i, step: F.coalesce(F.get(gone, i + step), F.lit(-9))
    begins = F.filter(gone, lambda x, i: next_to(i, -1) != x - 1)
    ends = F.transform(F.filter(gone, lambda x, i: next_to(i, 1) != x + 1), lambda x: x + 1)
    # What stays lies between the runs of removed parts.
    stays = F.arrays_zip(F.concat(F.array(F.lit(0)), ends).alias("a"), F.concat(begins, F.array(F.size("_parts"))).alias("b"))
    joined = F.array_join(F.transform(stays, lambda r: F.array_join(F.slice("_parts", r["a"] + 1, F.greatest(r["b"] - r["a"], F.lit(0))), "")), "")
    rest = F.when(F.array_contains(gone, F.size("_parts") - 1), F.rtrim(joined, F.lit("\n"))).otherwise(joined)
    removed = F.size(F.filter(gone, lambda i: _inner(F.get("_parts", i)) != ""))
    found = repeated_lines(docs).withColumnRenamed("covered", "_gone")
    split = docs.drop("n_removed").join(found, "doc_id", "left").withColumn("_parts", F.when(gone.isNotNull(), parts))
    return split.withColumn("text", F.when(gone.isNull(), F.col("text")).otherwise(rest)) \
        .withColumn("n_removed", F.when(gone.isNull(), 0).otherwise(removed)).drop("_gone", "_parts")


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return remove_repeated_lines(docs)
