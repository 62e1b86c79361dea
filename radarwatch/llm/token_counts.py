"""Token counts by byte-pair merging, for budgets and length limits.

A SentencePiece BPE model splits a text into characters and then merges the adjacent pair with
the best score until no pair is a piece. The number of tokens is the number of initial symbols
minus the number of merges, so counting needs no token ids. Merges run on a heap of candidate
pairs over a linked list of symbols.

Merging never crosses certain places in a text (before a run of spaces, and between letters and
other characters, where the vocabulary has no piece that spans them), so texts are cut there and
each worker remembers the counts of segments it has merged.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radarwatch.llm.common import local_path, read_table

SPACE = "▁"  # how pieces write a space
LETTERS = r"[^\W\d_]"


class SegmentCounts(dict):
    """Tokens of each text segment seen so far; a new segment is merged when first asked for."""

    def __init__(self, model_file: str, max_entries: int = 1 << 19):
        super().__init__()
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=local_path(model_file))
        if model.normalize("Ａ  b ") != f"{SPACE}Ａ{SPACE}{SPACE}b{SPACE}":
            raise ValueError(f"{model_file} rewrites texts before splitting them; only identity normalisation is supported")
        self.max_entries = max_entries
        self.ranks = {
            model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        self.split = re.compile(self._pattern()).findall

    def _pattern(self) -> str:
        """Segments no piece crosses: after optional spaces, letters or others; else up to the next space."""
        inner = [p.lstrip(SPACE) for p in self.ranks]
        if any(SPACE in p for p in inner):
            return r"(?s).+"
        letter = re.compile(LETTERS).match
        if any(bool(letter(a)) != bool(letter(b)) for p in inner for a, b in zip(p, p[1:])):
            return f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        return rf"{SPACE}*{LETTERS}+|{SPACE}*(?:[\W\d_](?<!{SPACE}))+|{SPACE}+"

    def __missing__(self, segment: str) -> int:
        if len(self) >= self.max_entries:
            self.clear()
        count = self[segment] = self.merge(segment)
        return count

    def merge(self, segment: str) -> int:
        """Initial symbols minus merges. A character without a piece stands for its UTF-8 bytes."""
        ranks, symbols = self.ranks, list(segment)
        count = sum(1 if s in ranks else len(s.encode()) for s in symbols)
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(ranks[p], i, p) for i, p in enumerate(map(str.__add__, symbols, symbols[1:])) if p in ranks]
        heapq.heapify(heap)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            if right == end or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = pair, ""
            count -= 1
            following = after[left] = after[right]
            if following < end:
                before[following] = left
                if (p := pair + symbols[following]) in ranks:
                    heapq.heappush(heap, (ranks[p], left, p))
            if (previous := before[left]) >= 0 and (p := symbols[previous] + pair) in ranks:
                heapq.heappush(heap, (ranks[p], previous, p))
        return count

    def of_text(self, text: str | None) -> int:
        """Tokens of a whole text, without begin and end tokens. Null and empty texts have none."""
        if not text:
            return 0
        return sum(map(self.__getitem__, self.split(SPACE + text.replace(" ", SPACE))))


_loaded: dict[str, SegmentCounts] = {}


def token_counter(model_file: str) -> Callable[[Column], Column]:
    """A column function that counts a text column's tokens under a SentencePiece BPE model.

    `model_file` may hold $VARIABLES, filled in on the executors. Null and empty texts give 0;
    very long texts are counted whole.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if model_file not in _loaded:  # workers are reused between tasks
            _loaded[model_file] = SegmentCounts(model_file)
        of_text = _loaded[model_file].of_text
        for texts in batches:
            yield pa.array((of_text(t.as_py()) for t in texts), pa.int64())

    return count


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Each document's bytes and tokens, and whether it has more than `limit` tokens.

    One row per input row, repeated ids included. Only `doc_id` and `text` are read.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                          token_counter(model_file)(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents under the 32k-piece model."""
    return token_counts(read_table(spark, root, "documents"), "$TOKENIZER_DIR/piece_bpe_32k.model")
