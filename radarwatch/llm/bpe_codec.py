"""Exact byte-pair encoding in linear time, and decoding through an offset table.

Encoding finds all vocabulary tokens in a piece of text with an Aho-Corasick automaton, then
walks from the left taking the longest token that may follow the last one, and steps back when
none fits. Two tokens may stand side by side if byte-pair merging of their joint text would have
produced just those two; a piece of text has one sequence whose neighbours all agree, and it is
the one that merging gives.

Decoding keeps all tokens' bytes in one buffer with an offset per id and gathers the slices.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radarwatch.llm.common import local_path, read_table, worker_tool

#: White space as Unicode lists it (Python's own \s also has four control characters).
SPACES = "\t-\r " + "".join(map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
#: The byte-level pre-tokenizer's pieces: contractions, letters, numbers, other signs, spaces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = 1 << 40


def byte_letters() -> dict[str, int]:
    """The byte for each letter of byte-level vocabularies: printable Latin-1 stands for itself,
    the other bytes take the code points from 256 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec(dict):
    """Encoder and decoder of a byte-level BPE tokenizer file.

    As a dictionary it holds the packed ids of text chunks met so far (spaces and what follows).
    """

    def __init__(self, tokenizer_file: str, encodes: bool = True, max_entries: int = 1 << 18):
        super().__init__()
        with open(local_path(tokenizer_file), encoding="utf-8") as file:
            spec = json.load(file)
        self._check(spec, tokenizer_file)
        self.room = max_entries // 2  # for chunks, and as many that were in use before them
        self.older: dict[str, bytes] = {}
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        spell = {token: bytes(letters[c] for c in token) for token in vocab}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}

        size = 1 + max([*vocab.values(), *self.special.values()])
        table = [b""] * size
        for token, i in vocab.items():
            table[i] = spell[token]
        for token, i in self.special.items():
            table[i] = token.encode()
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in table])])
        self.buffer = np.frombuffer(b"".join(table), np.uint8)

        if encodes:
            self._prepare_encoding(spec["model"], spell)

    def _prepare_encoding(self, model: dict, spell: dict[str, bytes]) -> None:
        import ahocorasick
        import regex

        vocab = model["vocab"]
        self.matches = ahocorasick.Automaton()
        for token, i in vocab.items():
            self.matches.add_word(spell[token].decode("latin-1"), i)
        self.matches.make_automaton()
        # Each token's size, and the longest other token that it begins with (-1: none).
        ids = {spelled: vocab[token] for token, spelled in spell.items()}
        self.sizes = np.diff(self.offsets).tolist()
        self.shorter = [-1] * len(self.sizes)
        for spelled, i in ids.items():
            self.shorter[i] = next((ids[spelled[:n]] for n in range(len(spelled) - 1, 0, -1) if spelled[:n] in ids), -1)

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank, self.parts, self.born = {}, {}, {}
        for rank, (a, b) in enumerate(merges):
            pair, whole = (vocab[a], vocab[b]), vocab[a + b]
            self.rank[pair] = rank
            self.parts.setdefault(whole, pair)
            self.born.setdefault(whole, rank)
        self.fits = lru_cache(1 << 16)(self._fits)

        self.chunks = re.compile(rf" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+").findall
        self.pieces = regex.compile(PIECES.replace(r"[^\s", f"[^{SPACES}").replace(r"\s", f"[{SPACES}]").replace(r"\S", f"[^{SPACES}]")).findall
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else lambda text: [text]

    @staticmethod
    def _check(spec: dict, name: str) -> None:
        model, pre = spec["model"], spec["pre_tokenizer"]
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if model["type"] != "BPE" or not plain or spec["normalizer"] or pre["type"] != "ByteLevel" or pre["add_prefix_space"]:
            raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' joint text keeps a boundary between them.

        Goes back in time from the finished tokens: undo the younger one's last merge and look at
        the parts that touch. A merge across the boundary would have won if it ranks before the
        merges that used up those parts; at equal rank the pair further left goes first.
        """
        used_left = used_right = NEVER
        while True:
            across = self.rank.get((left, right), NEVER)
            if across < used_left and across <= used_right and across != NEVER:
                return False
            born_left, born_right = self.born.get(left, -1), self.born.get(right, -1)
            if born_left == born_right == -1:
                return True
            if born_left > born_right:
                used_left, left = born_left, self.parts[left][1]
            else:
                used_right, right = born_right, self.parts[right][0]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of a piece the pre-tokenizer doesn't split further."""
        text = piece.encode().decode("latin-1")
        longest = self.matches.iter_long
        ids: list[int] = []
        dead, at, end = set(), 0, len(text)
        token = next(longest(text))[1]
        while at < end:
            while token >= 0 and (at + self.sizes[token] in dead or (ids and not self.fits(ids[-1], token))):
                token = self.shorter[token]
            if token >= 0:
                ids.append(token)
                at += self.sizes[token]
                if at < end:
                    token = next(longest(text, at))[1]
            else:
                dead.add(at)
                at -= self.sizes[ids[-1]]
                token = self.shorter[ids.pop()]
        return ids

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.room:
            self.older = dict(self)
            self.clear()
        packed = self.older.get(chunk)
        if packed is None:
            pieces = self.pieces(chunk)
            # Signs next to a word make many chunks of one word, so pieces are remembered too.
            packed = array("I", self.encode_piece(chunk)).tobytes() if len(pieces) == 1 else b"".join(map(self.__getitem__, pieces))
        self[chunk] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """A text's ids as little-endian unsigned 32-bit integers. Null and empty texts have none."""
        out = []
        for k, part in enumerate(self.cut(text or "")):
            if k % 2:
                out.append(array("I", [self.special[part]]).tobytes())
            else:
                out.extend(map(self.__getitem__, self.chunks(part)))
        return b"".join(out)

    def decode(self, packed: bytes | None) -> str:
        """The text of packed ids; bytes that are no valid UTF-8 become replacement characters."""
        ids = np.frombuffer(packed or b"", "<u4").astype(np.int64)
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        places = np.repeat(starts - ends + sizes, sizes) + np.arange(total)
        return self.buffer[places].tobytes().decode("utf-8", "replace")


@worker_tool(2)
def _codec(tokenizer_file: str, encodes: bool) -> Codec:
    return Codec(tokenizer_file, encodes)


def encoder(tokenizer_file: str) -> Callable[[Column], Column]:
    """A column function from texts to packed ids (binary, 4 little-endian bytes per id)."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(tokenizer_file, True)
        for texts in batches:
            yield pa.array((codec.encode(t.as_py()) for t in texts), pa.binary())

    return encode


def decoder(tokenizer_file: str) -> Callable[[Column], Column]:
    """A column function from packed ids back to texts."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(tokenizer_file, False)
        for packed in batches:
            yield pa.array((codec.decode(p.as_py()) for p in packed), pa.string())

    return decode


def round_trip(tokenizer_file: str) -> Callable[[Column], Column]:
    """A column function from texts to a struct of packed `ids` and the text `decoded` from them.

    One worker does both, which takes less memory than an encoder and a decoder side by side.
    """

    @F.arrow_udf("ids binary, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(tokenizer_file, True)
        for texts in batches:
            ids = pa.array((codec.encode(t.as_py()) for t in texts), pa.binary())
            decoded = pa.array((codec.decode(p.as_py()) for p in ids), pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return both


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Each document's packed `ids`, their number `n_tokens`, and the text `decoded` from them.

    One row per input row, repeated ids included. Only `doc_id` and `text` are read. Null and
    empty texts give no ids and an empty text. Special tokens' strings in a text become those tokens.
    """
    encoded = docs.select("doc_id", round_trip(tokenizer_file)(F.col("text")).alias("t")).select("doc_id", "t.*")
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents' ids and decoded texts under the 50k byte-level vocabulary."""
    encoded = encode_documents(read_table(spark, root, "documents"), "$TOKENIZER_DIR/byte_bpe_50k.json")
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
