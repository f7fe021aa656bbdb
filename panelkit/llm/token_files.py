"""Token files: the ids of all texts, in order, as patched frame-of-reference blocks.

A file is a Parquet table; each row holds the ids of some successive texts.  They
are cut into blocks of 4096 ids.  A block stores its smallest id and, for every
id, the difference to it in as many bits as 95 in 100 differences need.  The
larger differences go to an exception list, as place and value.  The row's index
tells where each block begins, so one block can be read alone.
"""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType
from tokenizers import Tokenizer

from panelkit.llm import word_arrays as wa
from panelkit.session import scratch_dir
from panelkit.sources.tables import table_path

BLOCK_IDS = 4096
#: Share of the differences that fit the width of their block.
PACKED_PERCENT = 95
#: A row is closed once it has so many ids.
ROW_IDS = 1 << 20
#: End-of-text id, written after each text.
END_ID = 2
#: Pieces of text whose ids a task remembers.
_REMEMBERED = 1_000_000

_FILE = StructType().add("shard", LongType()).add("start", LongType()).add("doc_ids", ArrayType(LongType())).add("doc_sizes", ArrayType(LongType())) \
    .add("block_starts", ArrayType(LongType())).add("blocks", BinaryType())
_DOC = StructType().add("shard", LongType()).add("doc_id", LongType()).add("start", LongType()).add("n_tokens", LongType()).add("ids_crc32", LongType())


def pack_block(ids: np.ndarray) -> bytes:
    """One block: least id, width, number of ids and exceptions, packed differences, places and values of the exceptions."""
    least = ids.min()
    rest = (ids - least).astype(np.uint32)
    width = int(np.partition(rest, k := (len(rest) - 1) * PACKED_PERCENT // 100)[k]).bit_length()
    over = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, dtype=int)
    bits = rest[:, None] >> np.arange(width, dtype=np.uint32) & 1
    head = np.array([least, width, len(ids), len(over)], dtype="<u4")
    return head.tobytes() + np.packbits(bits.astype(np.uint8), bitorder="little").tobytes() + over.astype("<u2").tobytes() + rest[over].astype("<u4").tobytes()


def unpack_block(data: bytes) -> np.ndarray:
    """The ids of one block."""
    least, width, count, over = np.frombuffer(data, "<u4", 4).tolist()
    packed = -(-width * count // 8)
    bits = np.unpackbits(np.frombuffer(data, np.uint8, packed, 16), count=width * count, bitorder="little").reshape(count, width)
    rest = np.zeros(count, dtype=np.uint32)
    for place in range(width):
        rest |= bits[:, place].astype(np.uint32) << np.uint32(place)
    places = np.frombuffer(data, "<u2", over, 16 + packed)
    rest[places] = np.frombuffer(data, "<u4", over, 16 + packed + 2 * over)
    return rest + np.uint32(least)


def _table(is_member) -> np.ndarray:
    return np.array([is_member(b) for b in range(256)], dtype=bool)


_ASCII_BLANK = _table(lambda b: b == 0x20 or 0x09 <= b <= 0x0D or 0x1C <= b <= 0x1F)
_ALNUM = _table(lambda b: b < 0x80 and chr(b).isalnum())
#: Signs that no token shares with a letter or digit before them; an apostrophe may be part of a contraction.
_SIGN = _table(lambda b: 0x21 <= b < 0x7F and not chr(b).isalnum() and b != 0x27)


def _blank_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether white space, also beyond ASCII, starts at these bytes."""
    one, two, three = (data[np.minimum(at + k, len(data) - 1)] for k in range(3))
    wide = (one == 0xC2) & ((two == 0x85) | (two == 0xA0)) | (one == 0xE1) & (two == 0x9A) & (three == 0x80) | (one == 0xE3) & (two == 0x80) & (three == 0x80)
    return _ASCII_BLANK[one] | wide | (one == 0xE2) & ((two == 0x80) & ((three <= 0x8A) | (three == 0xA8) | (three == 0xA9) | (three == 0xAF)) | (two == 0x81) & (three == 0x9F))


class Encoder:
    """Ids of texts by a tokenizer, given as the bytes of its file.

    A byte-level tokenizer never joins a single space to what stands before it,
    nor a sign to a letter, nor a single line end to anything.  So texts are cut
    there, all pieces of a batch are looked up at once by their 64-bit hash, and
    only pieces not seen before are worked out.  Texts with longer runs of spaces,
    and other tokenizers, go through the tokenizer whole.  What is remembered is
    a few arrays; they are emptied beyond ``remembered`` pieces.
    """

    def __init__(self, tokenizer: bytes, remembered: int = _REMEMBERED):
        self.tokenizer, self.remembered = Tokenizer.from_buffer(tokenizer), remembered
        made = json.loads(tokenizer)
        split = made.get("pre_tokenizer") or {}
        self.special = [t["content"].encode() for t in made.get("added_tokens", []) if t["content"]]
        self.cut = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not made.get("normalizer")
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids[-1]
        self._forget()

    def _forget(self) -> None:
        self.keys, self.ids = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint32)
        self.begin, self.length = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Work out new pieces, given by ascending key and their place in ``data``."""
        size = end - start + 1
        last = np.cumsum(size) - 1
        lines = data[np.minimum(np.arange(size.sum()) - np.repeat(last + 1 - size - start, size), len(data) - 1)]
        lines[last] = 0x0A
        blank = np.add.reduceat(_ASCII_BLANK[lines] | (lines >= 0xC2) & (lines <= 0xE3) & _blank_at(lines, np.arange(len(lines))), last + 1 - size)
        # Pieces without white space inside are encoded as lines of one text: a line end is a token of its own.
        simple = blank == 1 + (data[start] == 0x20)
        found, ends = self.ids[:0], np.zeros(0, dtype=np.int64)
        if simple.any():
            text = lines[np.repeat(simple, size)].tobytes().decode("utf-8", "replace")
            found = self._encoded([text])[0]
            ends = np.flatnonzero(found == self.line_end)
            if len(ends) != simple.sum():
                simple[:], found, ends = False, found[:0], ends[:0]
        length = np.zeros(len(keys), dtype=np.int64)
        length[simple] = np.diff(ends, prepend=-1) - 1
        others = self._encoded([data[start[i] : end[i]].tobytes().decode("utf-8", "replace") for i in np.flatnonzero(~simple)])
        length[~simple] = [len(o) for o in others]
        ids = np.concatenate([np.delete(found, ends), *others])
        begin = np.empty(len(keys), dtype=np.int64)
        order = np.concatenate([np.flatnonzero(simple), np.flatnonzero(~simple)])
        begin[order] = len(self.ids) + np.cumsum(length[order]) - length[order]
        at = np.searchsorted(self.keys, keys)
        self.keys, self.begin, self.length = (np.insert(old, at, new) for old, new in ((self.keys, keys), (self.begin, begin), (self.length, length)))
        self.ids = np.concatenate([self.ids, ids])

    @staticmethod
    def _pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the pieces start that can be encoded each on its own."""
        starts = data == 0x20
        starts[1:] |= _SIGN[data[1:]] & _ALNUM[data[:-1]]
        line = np.flatnonzero(data == 0x0A)
        line = line[(line > 2) & (line < len(data) - 1)]
        before = _ASCII_BLANK[data[line - 1]] | (data[line - 1] >= 0x80) & (_blank_at(data, line - 2) & (data[line - 2] == 0xC2) | _blank_at(data, line - 3) & (data[line - 3] >= 0xE1))
        line = line[~before & ((data[line + 1] == 0x20) | ~_blank_at(data, line + 1))]
        starts[line] = starts[line + 1] = True
        starts[offsets[:-1][offsets[:-1] < len(data)]] = True
        return np.flatnonzero(starts)

    def _whole(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which texts have to go through the tokenizer whole."""
        n = len(offsets) - 1
        if not self.cut:
            return np.ones(n, dtype=bool)
        whole = np.zeros(n, dtype=bool)
        spaces = np.flatnonzero(data == 0x20)
        text = np.searchsorted(offsets, spaces, side="right") - 1
        last = spaces + 1 == offsets[text + 1]
        whole[text[last | _blank_at(data, spaces + 1)]] = True
        blob = data.tobytes()
        for special in self.special:
            at = blob.find(special)
            while at >= 0:
                whole[np.searchsorted(offsets, at, side="right") - 1] = True
                at = blob.find(special, at + 1)
        return whole

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of several texts, given as UTF-8 bytes and offsets, one after the other; and how many each has."""
        n = len(offsets) - 1
        whole = self._whole(data, offsets)
        if len(self.keys) > self.remembered:
            self._forget()
        start = self._pieces(data, offsets)
        end = np.append(start[1:], len(data))[: len(start)]
        key = wa.span_hashes(data, start)
        text = np.searchsorted(offsets, start, side="right") - 1
        used = ~whole[text]
        start, end, key, text = start[used], end[used], key[used], text[used]
        unique, one, which = np.unique(key, return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.keys, unique), max(len(self.keys) - 1, 0))
        new = np.flatnonzero(self.keys[place] != unique) if len(self.keys) else np.arange(len(unique))
        if len(new):
            self._learn(unique[new], data, start[one[new]], end[one[new]])
        at = np.searchsorted(self.keys, unique)[which]
        length = self.length[at]
        ids = self.ids[np.repeat(self.begin[at] - (np.cumsum(length) - length), length) + np.arange(length.sum())]
        sizes = np.bincount(text, length, n).astype(np.int64)
        slow = np.flatnonzero(whole)
        if len(slow):
            ends = np.cumsum(sizes)[slow]
            own = self._encoded([data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace") for i in slow])
            sizes[slow] = [len(o) for o in own]
            ids = np.concatenate([x for pair in zip(np.split(ids, ends), [*own, ids[:0]]) for x in pair])
        return ids, sizes


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of ``docs`` and write the token files to ``path``, by ascending ``doc_id``.

    Null texts count as empty ones, which have the end id alone.  Rows without a
    ``doc_id`` come first; rows of the same one follow each other.
    """
    with open(tokenizer_file, "rb") as f:
        # A Python worker keeps a broadcast value, and so what the encoder remembers, from task to task.
        encoder = docs.sparkSession.sparkContext.broadcast(Encoder(f.read()))

    def encode(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        shard, start = TaskContext.get().partitionId(), 0
        held, names, sizes, parts = 0, [], [], []

        def row():
            ids = np.concatenate(parts)
            blocks = [pack_block(ids[at : at + BLOCK_IDS]) for at in range(0, len(ids), BLOCK_IDS)]
            starts = np.cumsum([0] + [len(b) for b in blocks[:-1]])
            values = [[shard], [start], [sum(names, [])], [np.concatenate(sizes)], [starts], [b"".join(blocks)]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, _ARROW)], names=_FILE.names)

        for batch in batches:
            at = 0
            for data, offsets in wa.slices(batch["text"]):
                ids, count = encoder.value(data, offsets)
                parts.append(np.insert(ids, np.cumsum(count), end_id))
                names.append(batch["doc_id"].slice(at, len(count)).to_pylist())
                sizes.append(count + 1)
                at += len(count)
                held += len(parts[-1])
                if held >= ROW_IDS:
                    yield row()
                    start, held, names, sizes, parts = start + held, 0, [], [], []
        if parts:
            yield row()

    docs.select("doc_id", "text").orderBy("doc_id").mapInArrow(encode, _FILE).write.parquet(path)


_ARROW = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]


def row_ids(block_starts: list[int], blocks: bytes) -> np.ndarray:
    """All ids of one row of a token file."""
    return np.concatenate([unpack_block(blocks[a:b]) for a, b in zip(block_starts, [*block_starts[1:], len(blocks)])])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the token files at ``path`` hold of each text: ``doc_id``, ``start`` (ids of all texts before it), ``n_tokens`` and ``ids_crc32``."""

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, sizes = row_ids(row["block_starts"], row["blocks"]).astype("<u4"), np.array(row["doc_sizes"])
                ends = np.cumsum(sizes)
                crc = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends, sizes)]
                columns = [[row["shard"]] * len(sizes), row["doc_ids"], row["start"] + ends - sizes, sizes, crc]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_DOC.names)

    files = spark.read.schema(_FILE).parquet(path)
    # One row for each shard, of which there are as many as tasks that wrote.
    totals = files.groupBy("shard").agg(F.sum(F.aggregate("doc_sizes", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    found = files.mapInArrow(decode, _DOC).join(before, "shard")
    return found.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to a new folder beside the session's checkpoints, and read them back."""
    spark = docs.sparkSession
    path = scratch_dir(spark, "token-files")
    write_tokens(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_documents(spark, path)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document in the token files of the corpus."""
    return tokenize(spark.read.parquet(table_path(root, "documents")))
