"""Exact ranked search for words: the best documents for each item of a query set.

One pass over the texts keeps, per document, its length and how often it holds each term of the items.
Spark adds up what the weights need, and every task then searches its own documents:

* The lists of a query's rarer terms are short. They are added up first, a term at a time, and the sums
  act as one further list.
* The lists of common terms are long. They are read a document at a time next to the sums, and only in
  ranges of documents that can still reach the best k: each range knows the highest value of each list.

The best k of all tasks are merged per item. Items go through in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radarwatch.llm.common import keep, read_table

ITEM_TERMS = 200_000  # expected terms of the items that are searched together
CHUNK = 1 << 15  # documents searched together
RANGE = 128  # documents that share a bound

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII. A-Z count as a-z.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return (text or b"").translate(FOLD).split()


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of each item, over all rows that share its id."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"]):
                found = list(set(terms_of(text.as_py())))
                yield pa.RecordBatch.from_pydict({"item_id": pa.array([item] * len(found), pa.int64()), "term": pa.array(found, pa.binary())})

    rows = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(split, "item_id long, term binary").distinct()


def postings(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms `n`, and which of the given terms it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(places)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place_of = shared.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                words = terms_of(text.as_py())
                found = Counter(map(place_of, words))
                del found[None]
                sizes.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n": pa.array(sizes, pa.int64()), "terms": pa.array(terms, pa.list_(pa.int32())),
                                              "counts": pa.array(counts, pa.list_(pa.int32()))})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


class Lists:
    """Values by list and document, both rising, with the highest value of every range of documents."""

    def __init__(self, lists: np.ndarray, docs: np.ndarray, values: np.ndarray, n_lists: int):
        self.docs, self.values = docs, values
        ranges = docs // RANGE
        self.starts = np.flatnonzero(np.diff(lists, prepend=-1) | np.diff(ranges, prepend=-1))
        self.ends = np.append(self.starts[1:], len(docs))
        self.ranges = ranges[self.starts]
        self.highest = np.maximum.reduceat(values, self.starts) if len(values) else values
        self.bounds = np.searchsorted(lists[self.starts], np.arange(n_lists + 1))  # each list's ranges
        self.sizes = np.bincount(lists, minlength=n_lists)

    def read(self, which: int) -> tuple[np.ndarray, np.ndarray]:
        """A whole list."""
        first, last = self.bounds[which], self.bounds[which + 1]
        part = slice(self.starts[first], self.ends[last - 1]) if first < last else slice(0)
        return self.docs[part], self.values[part]

    def skim(self, which: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A list's documents and values in the wanted ranges of documents only."""
        part = slice(self.bounds[which], self.bounds[which + 1])
        chosen = wanted[self.ranges[part]]
        starts = self.starts[part][chosen]
        sizes = self.ends[part][chosen] - starts
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return self.docs[at], self.values[at]


def best_in_chunk(lists: Lists, terms: np.ndarray, n_docs: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that hold one of the terms, with their summed values: the k best with ties, and only
    those that reach `floor`."""
    n_ranges = -(-n_docs // RANGE)
    terms = terms[lists.sizes[terms] > 0]
    short = lists.sizes[terms] <= n_ranges  # ranges would hold one entry or fewer: nothing to skip
    parts = [lists.read(t) for t in terms[short]]
    docs, place = np.unique(np.concatenate([d for d, _ in parts] or [np.empty(0, np.int64)]), return_inverse=True)
    sums = np.zeros(len(docs), np.int64)
    np.add.at(sums, place, np.concatenate([v for _, v in parts] or [np.empty(0, np.int64)]))
    added = Lists(np.zeros(len(docs), np.int64), docs, sums, 1)
    if len(sums) >= k:  # sums only grow, so the k-th is a floor already
        floor = max(floor, np.partition(sums, -k)[-k])

    iterators = [(added, 0)] * (len(docs) > 0) + [(lists, t) for t in terms[~short]]
    reach = np.zeros(n_ranges, np.int64)
    for source, which in iterators:
        part = slice(source.bounds[which], source.bounds[which + 1])
        reach[source.ranges[part]] += source.highest[part]

    best, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    start, width = 0, 8
    while start < n_ranges:
        wanted = np.zeros(n_ranges, bool)
        ahead = start + np.flatnonzero(reach[start:] >= floor)[:width]
        if not len(ahead):
            break
        wanted[ahead] = True
        start, width = ahead[-1] + 1, 2 * width
        found = np.zeros(n_docs + 1, np.int64)
        for source, which in iterators:
            at, values = source.skim(which, wanted)
            found[at] += values
        at = np.flatnonzero(found >= max(floor, 1))
        best, scores = np.append(best, at), np.append(scores, found[at])
        if len(best) >= k:
            floor = max(floor, np.partition(scores, -k)[-k])
            best, scores = best[scores >= floor], scores[scores >= floor]
    return best, scores


def search_block(docs: DataFrame, queries: dict[int | None, list[bytes]], k: int) -> DataFrame:
    """The k best documents of each task for each query: item_id, doc_id, score."""
    places: dict[bytes, int] = {}
    asked = [(item, np.array([places.setdefault(t, len(places)) for t in terms])) for item, terms in queries.items()]
    held = keep(postings(docs, places), "postings")
    n_docs, length = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(places), np.int64)
    for place, df in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[place] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((asked, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked)
        for chunk in chunks(batches):
            order = np.argsort(chunk["doc_id"].to_numpy(), kind="stable")
            chunk = chunk.take(pa.array(order)).combine_chunks()
            ids, sizes = chunk["doc_id"].to_numpy(), chunk["n"].to_numpy()
            terms, counts = (chunk[c].combine_chunks() for c in ("terms", "counts"))
            doc = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))
            terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            long = 10 + 90 * sizes * n_docs // length
            values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * long[doc]))
            order = np.argsort(terms, kind="stable")
            lists = Lists(terms[order], doc[order], values[order], len(weights))
            for i, (_, wanted) in enumerate(asked):
                names, scores = best[i]
                at, found = best_in_chunk(lists, wanted, len(ids), k, scores[-1] if len(scores) == k else 1)
                if len(at):
                    names, scores = np.append(names, ids[at]), np.append(scores, found)
                    first = np.lexsort((names, -scores))[:k]
                    best[i] = names[first], scores[first]
        for (item, _), (names, scores) in zip(asked, best):
            yield pa.RecordBatch.from_pydict({"item_id": pa.array([item] * len(names), pa.int64()), "doc_id": names, "score": scores})

    return held.where("doc_id is not null and size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, up to CHUNK or a batch more at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= CHUNK:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring documents for each item: item_id, rank (from 1), doc_id, score.

    `docs` has doc_id and text, `items` item_id and text. A document's score adds up, over the item's
    distinct terms, the term's weight times a value that grows with its count and falls with the
    document's length, all in whole numbers. Only scores above 0 count; ties go to smaller ids.
    Item rows that share an id form one item. Rows of documents that share an id are documents of their
    own; one without an id counts in all weights but is never a result. Null texts hold no term.
    """
    terms = keep(item_terms(items), "item-terms")
    blocks = -(-terms.count() // ITEM_TERMS) or 1
    block = F.pmod(F.xxhash64(F.coalesce("item_id", F.lit(-1))), F.lit(blocks))
    found = None
    for number in range(blocks):
        queries: dict[int | None, list[bytes]] = {}
        for item, term in terms.where(block == number).collect():
            queries.setdefault(item, []).append(bytes(term))
        part = search_block(docs, queries, k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 10 best documents for each benchmark item."""
    return ranked_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
