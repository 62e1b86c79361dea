"""Tokenized corpora as compressed files that many readers can decode at once.

A store is a Parquet folder. Each row is a segment: whole documents in ascending order of their
id, about SEGMENT_IDS token ids together. The segment's ids are entropy-coded (see rans.py) in
blocks of BLOCK_IDS that share the segment's frequency table. Each block can be decoded on its
own from its checkpoint, which holds the decoder states, where its words begin, and a checksum
of its ids.

Columns: part, segment (order of the segments), doc_ids, doc_tokens (ids of each document), n_ids,
table, states and words (all blocks', joined), checkpoints (ids, states, words and crc32 per block).
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radarwatch.llm import rans
from radarwatch.llm.bpe_codec import byte_letters
from radarwatch.llm.common import local_path, pieces, read_table
from radarwatch.session import work_dir

SEGMENT_IDS = 1 << 20
BLOCK_IDS = 1 << 18

SEGMENTS = ("part int, segment long, doc_ids array<long>, doc_tokens array<long>, n_ids long, "
            "table binary, states binary, words binary, checkpoints array<array<long>>")
ARROW_SEGMENTS = pa.schema([
    ("part", pa.int32()), ("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("table", pa.binary()),
    ("states", pa.binary()), ("words", pa.binary()), ("checkpoints", pa.list_(pa.list_(pa.int64())))])


#: A word of Latin letters, then ASCII signs.
LETTERS_AND_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)").fullmatch


class Words(dict):
    """Packed ids of the words met so far, as the tokenizers library gives them.

    For tokenizers whose pre-tokenizer drops white space, so that words are encoded one by one. Most
    words are letters with signs after them, which the pre-tokenizer parts. Such letters repeat
    with other signs and in upper case, and the library's model takes them directly.
    """

    def __init__(self, tokenizer_file: str, max_entries: int = 1 << 20):
        super().__init__()
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(local_path(tokenizer_file))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.room = max_entries // 2  # for words, and as many that were in use before them
        self.older: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.spelling = {byte: letter for letter, byte in byte_letters().items()}
        if self._library("a b") != self._library("a") + self._library("b"):
            raise ValueError(f"{tokenizer_file} doesn't encode words one by one")
        self.parted = all(self._library(a + b) == self._letters(a) + self._library(b) for a, b in (("Abc", "."), ("ÀÉßÿ", "*,'")))

    def _library(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, letters: str) -> bytes:
        letters = letters.lower()
        if letters not in self.parts:
            spelled = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.spelling)
            self.parts[letters] = array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()
        return self.parts[letters]

    def _encode(self, word: str) -> bytes:
        found = LETTERS_AND_SIGNS(word) if self.parted else None
        if found is None:
            return self._library(word)
        letters, signs = found.groups()
        if signs and signs not in self.parts:
            self.parts[signs] = self._library(signs)
        return self._letters(letters) + (self.parts[signs] if signs else b"")

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.room:
            self.older = dict(self)
            self.clear()
        if len(self.parts) >= self.room:
            self.parts.clear()
        ids = self[word] = self.older.get(word) or self._encode(word.decode())
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


_loaded: dict[str, Words] = {}


def pack_segment(part: int, segment: int, docs: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
    """One row of the store."""
    ids = np.concatenate([d[1] for d in docs])
    table, states, words, checkpoints = rans.Table.of(ids), [], [], []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at:at + BLOCK_IDS]
        s, w = rans.encode_block(block, table)
        states.append(s.astype("<u8").tobytes())
        words.append(w.astype("<u4").tobytes())
        checkpoints.append([len(block), len(s), len(w), zlib.crc32(block.astype("<u4").tobytes())])
    row = {"part": part, "segment": segment, "doc_ids": [d[0] for d in docs], "doc_tokens": [len(d[1]) for d in docs],
           "n_ids": len(ids), "table": table.pack(), "states": b"".join(states), "words": b"".join(words),
           "checkpoints": checkpoints}
    return pa.RecordBatch.from_pylist([row], ARROW_SEGMENTS)


def unpack_segment(row: dict) -> np.ndarray:
    """All ids of a segment. Raises ValueError on damaged blocks."""
    decoder = rans.Decoder(rans.Table.unpack(row["table"]))
    states, words = np.frombuffer(row["states"], "<u8"), np.frombuffer(row["words"], "<u4")
    out, s, w = [], 0, 0
    for n, n_states, n_words, checksum in row["checkpoints"]:
        ids = decoder.block(n, states[s:s + n_states], words[w:w + n_words])
        if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
            raise ValueError("damaged block")
        out.append(ids)
        s, w = s + n_states, w + n_words
    return np.concatenate(out) if out else np.empty(0, np.uint32)


def write_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenize `docs` (`doc_id`, `text`) and write them to a new folder, each ended by `end_id`.

    Null and empty texts are kept as documents of the end id alone; null ids come first; rows that
    share an id stay apart, ordered by text. A document longer than a segment gets a segment of
    its own with more blocks.
    """
    end = np.array([end_id], np.uint32)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _loaded:  # workers are reused between tasks
            _loaded[tokenizer_file] = Words(tokenizer_file)
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in pieces(batches):
            packed = map(_loaded[tokenizer_file].encode, batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), packed):
                ids = np.concatenate([np.frombuffer(ids, "<u4"), end])
                if held and size + len(ids) > SEGMENT_IDS:
                    yield pack_segment(part, number, held)
                    number, held, size = number + 1, [], 0
                held.append((doc_id, ids))
                size += len(ids)
        if held:
            yield pack_segment(part, number, held)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENTS).write.option("compression", "none").parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The store's documents in any order: part, segment, place (ids before it in its segment),
    doc_id, and its packed `ids` (binary, 4 little-endian bytes each)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            row = batch.to_pylist()[0]
            ids, ends = unpack_segment(row).astype("<u4"), np.cumsum(row["doc_tokens"])
            starts = ends - row["doc_tokens"]
            n = len(starts)
            yield pa.RecordBatch.from_arrays([
                pa.array([row["part"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int64()),
                pa.array(starts, pa.int64()), pa.array(row["doc_ids"], pa.int64()),
                pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            ], ["part", "segment", "place", "doc_id", "ids"])

    return spark.read.parquet(path).mapInArrow(documents, "part int, segment long, place long, doc_id long, ids binary")


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """How many ids of the whole store come before each segment (`segment_start`).

    Sums run over parts first (one row per written part), then inside each part.
    """
    sizes = spark.read.parquet(path).select("part", "segment", "n_ids")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("in_part", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)))
    return placed.join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("in_part")).alias("segment_start"))


def document_store_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as a store under the 49k word vocabulary, read it back, and give each
    document's position, size and checksum as found in the files."""
    path = work_dir(spark, "tokens")
    write_store(read_table(spark, root, "documents"), path, "$TOKENIZER_DIR/word_bpe_49k.json", end_id=1)
    docs = read_store(spark, path).select("part", "segment", "place", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                          F.crc32("ids").alias("ids_crc32"))
    return docs.join(segment_starts(spark, path), ["part", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
