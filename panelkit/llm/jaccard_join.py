"""Groups of texts that share most of their word n-grams.

Each text is a set of n-grams, all in one order: rare ones first.  Two sets that
are similar enough have one of their first n-grams in common, so sets meet by
these.  Where few meet, each two are compared; where many do, they are mostly
copies of one text, so all are first compared with one of them, and afterwards
only those that stayed apart.  A comparison walks the prefix tree of all sets
that are compared with one other: sets that begin alike share the count of what
they have in common so far, and a branch ends where too few n-grams are left.

The more texts there are, the more n-grams are shared by chance.  So that the
sets of such pairs need not be brought together, each set has a row of bits: a bit
is set if an odd number of its n-grams fall on it.  Where two rows differ, there
is an n-gram that only one of the sets has; too many of them rule the pair out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType

from panelkit.llm import word_arrays as wa
from panelkit.session import materialize
from panelkit.sources.tables import table_path

#: Counters of the table that orders n-grams by how common they are.  It counts
#: all n-grams of all texts; ones that share a counter only look more common.
COUNTERS = 1 << 20
#: Sets that meet in one n-gram are all compared with each other up to so many.
SMALL_GROUP = 24
#: Sets compared with one other that a task takes together.
TREE_SETS = 256
_BITS = 1 << 23

_SET = StructType().add("doc_id", LongType()).add("n", LongType()).add("set_id", LongType()).add("parity", ArrayType(LongType()))
_PART = StructType().add("part", IntegerType()).add("counts", BinaryType())
_KEY = StructType().add("gram", LongType()).add("doc_id", LongType()).add("n", LongType()).add("place", LongType())
_MET = StructType().add("gram", LongType()).add("a", LongType()).add("b", LongType()).add("n", LongType()).add("place", LongType())
_GRAMS = StructType().add("doc_id", LongType()).add("grams", BinaryType())
_LINK = StructType().add("a", LongType()).add("b", LongType())


def _gram_sets(texts: pa.Array, size: int):
    """(number of the first text, of texts, text of each gram, gram) of runs of texts; each text's grams differ and ascend."""
    at = 0
    for data, offsets in wa.slices(texts):
        words = wa.find_words(wa.LOWER[data], offsets, wa.SPACED)
        length = np.diff(words.first)
        parts = []
        for k in range(1, size + 1):
            first, gram = wa.windows(words, k)
            if k < size:  # a text of fewer words is one gram
                whole = length[words.text[first]] == k
                first, gram = first[whole], gram[whole]
            parts.append((words.text[first], gram))
        text, gram = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((gram, text))
        text, gram = text[order], gram[order]
        new = np.append(True, (gram[1:] != gram[:-1]) | (text[1:] != text[:-1]))[: len(gram)]
        yield at, len(offsets) - 1, text[new], gram[new]
        at += len(offsets) - 1


def _parity(n: np.ndarray, text: np.ndarray, gram: np.ndarray) -> pa.Array:
    """The row of bits of each text's ``n`` n-grams, which ascend in each text: at least ``n`` bits, in 1, 2, 4, 8... words of 64."""
    power = np.ceil(np.log2(np.maximum(n, 64) / 64)).astype(np.int64)
    ends = np.append(0, np.cumsum(1 << power))
    bits = np.zeros(ends[-1], dtype=np.uint64)
    word = ends[text] + (gram >> np.uint64(1) >> (63 - power[text]).astype(np.uint64)).astype(np.int64)
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
    if len(first):
        bits[word[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (gram & np.uint64(63)), first)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bits.view(np.int64)))


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, size, hash and row of bits of the n-gram set of each text."""

    def describe(batches):
        for batch in batches:
            for at, count, text, gram in _gram_sets(batch["text"], size):
                n = np.bincount(text, minlength=count)
                total = np.concatenate([[np.uint64(0)], np.cumsum(wa.mix(gram + np.uint64(1)), dtype=np.uint64)])
                ends = np.cumsum(n)
                own = wa.mix(total[ends] - total[ends - n] + n.astype(np.uint64))
                columns = [batch["doc_id"].slice(at, count), pa.array(n), pa.array(own.view(np.int64)), _parity(n, text, gram)]
                yield pa.RecordBatch.from_arrays(columns, names=_SET.names)

    return docs.select("doc_id", "text").mapInArrow(describe, _SET)


def _bit(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(_BITS))


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``wanted`` (``doc_id``) has, and a few others: a filter of fixed size, without a shuffle."""
    bit = _bit(F.col("doc_id"))
    bits = materialize(wanted.groupBy(F.bitmap_bucket_number(bit + 1).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit + 1)).alias("_bits")))
    place = F.bitmap_bit_position(bit + 1).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    has = byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0
    # A megabyte at most.  A filter in Python would need a process of its own beside the step that reads these rows.
    return docs.join(F.broadcast(bits), F.bitmap_bucket_number(bit + 1) == F.col("_bucket")).where(has).select(*docs.columns)


def _ordered(count: np.ndarray, text: np.ndarray, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grams of each text, rare ones first."""
    order = np.lexsort((gram, count[gram >> np.uint64(44)], text))
    return text[order], gram[order]


def _count_grams(docs: DataFrame, size: int) -> np.ndarray:
    """How many grams of all texts fall on each counter."""

    def count(batches):
        total = np.zeros(COUNTERS, dtype=np.uint32)
        for batch in batches:
            for _, _, _, gram in _gram_sets(batch["text"], size):
                total += np.bincount((gram >> np.uint64(44)).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(16), pa.int32()), pa.array([p.tobytes() for p in total.reshape(16, -1)])], names=_PART.names)

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), dtype=np.uint32)
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([c.tobytes() for c in total.values()])], names=_PART.names)

    out = np.zeros((16, COUNTERS // 16), dtype=np.uint32)
    for row in docs.select("text").mapInArrow(count, _PART).repartition(16, "part").mapInArrow(add, _PART).collect():
        out[row.part] = np.frombuffer(row.counts, dtype=np.uint32)
    return out.ravel()


def _first_grams(docs: DataFrame, size: int, percent: int, count) -> DataFrame:
    """The first grams of each set, of which two similar sets share one."""

    def keys(batches):
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for at, texts, text, gram in _gram_sets(batch["text"], size):
                text, gram = _ordered(count.value, text, gram)
                n = np.bincount(text, minlength=texts)
                place = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
                first = place <= n[text] - -(-percent * n[text] // 100)
                text = text[first]
                columns = [gram[first].view(np.int64), ids[at + text], n[text], place[first]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=_KEY.names)

    return docs.select("doc_id", "text").mapInArrow(keys, _KEY)


def _may_link(n: Column, place: Column, other_n: Column, other_place: Column, percent: int) -> Column:
    """Whether enough grams are left from here for two sets to be similar, if this is the first they share."""
    return F.least(n - place, other_n - other_place) * (100 + percent) >= (n + other_n) * percent


def _meet(keys: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` to compare, and (with ``b`` null) the members of groups too large to compare all."""

    def pairs(gram, ids, n, place):
        i, j = np.triu_indices(len(ids), 1)
        left = np.minimum(n[i] - place[i], n[j] - place[j])
        fit = left * (100 + percent) >= (n[i] + n[j]) * percent
        return np.minimum(ids[i], ids[j])[fit], np.maximum(ids[i], ids[j])[fit]

    def meet(batches):
        held, pivot = np.zeros((4, 0), dtype=np.int64), None  # rows of the last gram; its first member, if its group is large
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if not held.shape[1]:
                continue
            if pivot is not None:  # a large group goes on, with the same first member
                cut = int(np.searchsorted(held[0], pivot[0], side="right"))
                if cut:
                    yield large(held[:, :cut], pivot[1])
                held = held[:, cut:]
                if not held.shape[1]:
                    continue
                pivot = None
            cut = int(np.searchsorted(held[0], held[0, -1]))
            yield from done(held[:, :cut])
            held = held[:, cut:]
            if held.shape[1] > SMALL_GROUP:
                pivot = held[:2, 0].copy()
                yield large(held, pivot[1])
                held = held[:, :0]
        yield from done(held)

    def large(rows, pivot):
        gram, ids, n, place = rows
        other = ids[ids != pivot]
        columns = [np.append(gram, np.zeros(len(other), int)), np.append(ids, np.minimum(other, pivot)), np.append(np.zeros(len(ids), int), np.maximum(other, pivot)),
                   np.append(n, np.zeros(len(other), int)), np.append(place, np.zeros(len(other), int))]
        member = np.arange(len(columns[0])) < len(ids)
        return pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2], mask=member), *map(pa.array, columns[3:])], names=_MET.names)

    def done(rows):
        edges = np.append(np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1])[: rows.shape[1]]), rows.shape[1])
        small = []
        for i in np.flatnonzero(np.diff(edges) > 1):
            group = rows[:, edges[i] : edges[i + 1]]
            if group.shape[1] > SMALL_GROUP:
                yield large(group, group[1, 0])
            else:
                small.append(pairs(*group))
        if small:
            a, b = (np.concatenate(x) for x in zip(*small))
            zero = pa.array(np.zeros(len(a), int))
            yield pa.RecordBatch.from_arrays([zero, pa.array(a), pa.array(b), zero, zero], names=_MET.names)

    return keys.repartition("gram").sortWithinPartitions("gram", "doc_id").mapInArrow(meet, _MET)


def _close(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (``a``, ``b``) without those whose rows of bits show that too few n-grams are in both sets."""
    sets = _only(described.select("doc_id", "n", "parity"), pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("parity").alias(f"parity_{x}")) for x in "ab")
    words = F.least(F.size("parity_a"), F.size("parity_b"))

    def folded(row: str) -> Column:
        """The row as it is for a set with fewer words."""
        some = (F.size(row) / words).cast("int")
        return F.transform(F.sequence(F.lit(0), words - 1), lambda i: F.aggregate(F.slice(row, i * some + 1, some), F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y)))

    differ = F.aggregate(F.zip_with(folded("parity_a"), folded("parity_b"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    fits = differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    return pairs.join(a, "a").join(b, "b").where(fits).select("a", "b").distinct()


def _compare(docs: DataFrame, pairs: DataFrame, size: int, percent: int, count) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar."""

    def grams(batches):
        for batch in batches:
            for at, texts, text, gram in _gram_sets(batch["text"], size):
                text, gram = _ordered(count.value, text, gram)
                ends = np.cumsum(np.bincount(text, minlength=texts))[:-1]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, texts), pa.array([g.tobytes() for g in np.split(gram, ends)], pa.binary())], names=_GRAMS.names)

    def walk(batches):
        root = own = None
        for batch in batches:
            for a, b, data in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["grams"]):
                grams = np.frombuffer(data.as_buffer(), dtype=np.uint64)
                if a == b:  # comes first of its tree
                    root, own = np.sort(grams), len(grams)
                    last, common = grams[:0], np.zeros(1, dtype=int)
                    continue
                need = -(-percent * (own + len(grams)) // (100 + percent))
                same = min(len(last), len(grams), len(common) - 1)
                differs = np.flatnonzero(last[:same] != grams[:same])
                same = int(differs[0]) if len(differs) else same
                common, last = common[: same + 1], grams
                while same < len(grams) and common[-1] + min(len(grams) - same, own - common[-1]) >= need:
                    more = grams[same : same + 64]
                    at = np.minimum(np.searchsorted(root, more), own - 1)
                    common = np.append(common, common[-1] + np.cumsum(root[at] == more))
                    same += len(more)
                if same == len(grams) and common[-1] >= need:
                    yield a, b

    def links(batches):
        found = list(walk(batches))
        for at in range(0, len(found), 100_000):
            a, b = zip(*found[at : at + 100_000])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=_LINK.names)

    # The sets compared with one other are dealt to trees of some hundred each.
    dealt = pairs.withColumn("tree", F.pmod(F.xxhash64("b"), F.greatest(F.ceil(F.count("*").over(Window.partitionBy("a")) / TREE_SETS), F.lit(1))))
    wanted = materialize(dealt.select("a", "tree", "b").union(dealt.select("a", "tree", F.col("a").alias("b")).distinct()))
    sets = _only(docs, wanted.select(F.col("b").alias("doc_id"))).select("doc_id", "text").mapInArrow(grams, _GRAMS)
    rows = wanted.join(sets, wanted["b"] == sets["doc_id"]).select("a", "tree", "b", "grams")
    return rows.repartition("a", "tree").sortWithinPartitions("a", "tree", F.col("a") != F.col("b"), "grams").select("a", "b", "grams").mapInArrow(links, _LINK)


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``least``, the least id that links lead to, for every id in ``links`` (``a``, ``b``)."""
    both = materialize(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    label = materialize(both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.first("a")).alias("least")))
    while True:
        near = both.join(label, both["b"] == label["doc_id"]).groupBy(F.col("a").alias("doc_id")).agg(F.min("least").alias("near"))
        step = label.join(near, "doc_id").select("doc_id", F.least("least", "near").alias("least"), (F.col("near") < F.col("least")).alias("moved"))
        jump = label.select(F.col("doc_id").alias("least"), F.col("least").alias("far"))
        label = materialize(step.join(jump, "least", "left").select("doc_id", F.least("least", "far").alias("least"), "moved"))
        if label.where("moved").isEmpty():
            return label.select("doc_id", "least")
        label = label.drop("moved")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every text.

    Two texts are linked if the word n-grams (of ``size`` words) that both have
    are at least ``percent`` in 100 of those that either has.  ``component_id``
    is the least ``doc_id`` that links lead to.  Words stand between ASCII white
    space; A-Z count as lower case.  A text of fewer words is one n-gram.  A null
    text, or one without words, is linked with none.  Rows without a ``doc_id``
    are left out; rows of the same one count as one text.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    context = docs.sparkSession.sparkContext
    described = materialize(_describe(docs, size))
    full = described.where("n > 0")
    first = materialize(full.groupBy("set_id", "n").agg(F.min("doc_id").alias("first")))
    different = _only(docs, first.select(F.col("first").alias("doc_id")))
    count = context.broadcast(_count_grams(different, size))
    met = materialize(_meet(_first_grams(different, size, percent, count), percent))
    pairs = _close(met.where("b IS NOT NULL").select("a", "b").distinct(), described, percent)
    links = materialize(_compare(docs, materialize(pairs), size, percent, count))
    found = components(links)

    # Members of large groups that are still apart: all that are outside the group's largest part, with all others.
    member = met.where("b IS NULL").select("gram", F.col("a").alias("doc_id"), "n", "place").join(found, "doc_id", "left") \
        .withColumn("part", F.coalesce("least", "doc_id")).drop("least")
    sizes = member.groupBy("gram", "part").count()
    main = sizes.groupBy("gram").agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.count("*").alias("parts")).where("parts > 1").drop("parts")
    apart = materialize(member.join(main, "gram"))
    outside = apart.where("part != main").select("gram", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "n", "place", "part")))
    fits = _may_link(F.col("n"), F.col("place"), F.col("other_n"), F.col("other_place"), percent)
    rest = outside.join(apart, "gram").where((F.col("part") != F.col("other_part")) & fits).select(
        F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct()
    rest = materialize(_close(materialize(rest), described, percent))
    if not rest.isEmpty():
        found = components(links.union(_compare(docs, rest, size, percent, count)))

    own = described.groupBy("doc_id").agg(F.first("n").alias("n"), F.first("set_id").alias("set_id")).join(first, ["set_id", "n"], "left")
    return own.join(found.withColumnRenamed("doc_id", "first"), "first", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "first", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those similar to a text of lesser ``doc_id``, directly or through others."""
    others = similar_groups(docs, size, percent).where("component_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to: 85 in 100 of the runs of four words are the same."""
    return similar_groups(spark.read.parquet(table_path(root, "documents")), size=4, percent=85)
