"""Toxicity by the nearest labelled examples.

Texts are compared by plain TF-IDF cosine over all words of the examples. A document's nearest
examples vote with the inverse of their distance. Most words two texts share say nothing about
toxicity, so a vote also weighs more the more of the likeness comes from words that lean towards
toxic examples. The share of toxic votes becomes a probability by a logistic curve, fitted to the
examples themselves, each scored by the others. The nearest examples come along as evidence.

The search is exact. Examples lie in blocks; for each term a block knows its largest weight. The
sum of these bounds every score in the block, so blocks are read from the highest bound down until
no other block can hold a nearer example.

The examples are a sample of at most MAX_EXAMPLES rows per label. It fits into memory whatever the
size of the corpus; every document is scored.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radarwatch.llm.common import drop_worker_tools, read_table

MAX_EXAMPLES = 2500  # for each label
NEIGHBOURS = 60
BLOCK = 2048
TOXIC = 0.5  # score from which a text counts as toxic
SOFTEN = 0.02  # added to distances, so that an equal example doesn't decide alone
PLAIN_VOTE = 0.01  # what a vote weighs if no shared word leans towards toxic examples
CHANCE = 10.83  # leanings below this are taken for chance: the chi-square distribution exceeds it once in 1000
COPY = 0.8  # cosine from which an example counts as a near copy of another

_breaks = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))
ARROW_RESULT = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.struct([
    ("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())])))])


def plain(text: str | None) -> str:
    """Lower case, every word with a space on either side. One character stands for each UTF-8 byte."""
    return " " + "  ".join((text or "").lower().encode().translate(_breaks).decode("latin-1").split(" ")) + " "


def _leanings(examples: Iterable[tuple[np.ndarray, int]], size: int) -> np.ndarray:
    """For each word, the log-likelihood ratio against chance that it leans towards toxic examples,
    0 for those that don't or may do so by chance. `examples` holds the distinct words and the label of each."""
    found, totals = np.zeros((2, size)), np.zeros(2)
    for words, label in examples:
        found[label, words] += 1
        totals[label] += 1
    chance = totals / max(1.0, totals.sum())
    expected = np.maximum(found.sum(axis=0) * chance[:, None], 1e-9)
    ratio = 2 * (found * np.log(np.maximum(found, 1e-9) / expected)).sum(axis=0)
    return np.where((found[1] > expected[1]) & (ratio > CHANCE), ratio, 0.0)


def _log_odds(share: np.ndarray | float) -> np.ndarray | float:
    return np.log((share + 1e-3) / (1 - share + 1e-3))


def fit_curve(shares: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from vote shares to probabilities.

    Few examples leave the curve near slope 1 and offset 0; it never falls.
    """
    x = np.stack([_log_odds(shares), np.ones(len(shares))])
    start = np.array([1.0, 0.0])

    def loss(curve: np.ndarray) -> float:
        z = curve @ x
        return weights @ (np.logaddexp(0, z) - toxic * z) + ((curve - start) ** 2).sum() / 2

    curve = start
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(curve @ x, -500, 500)))
        slope = x @ (weights * (p - toxic)) + curve - start
        step = np.linalg.solve((x * (weights * p * (1 - p))) @ x.T + np.eye(2), slope)
        while np.abs(step).max() > 1e-9 and loss(curve - step) > loss(curve):
            step = step / 2
        curve = curve - step
        if np.abs(step).max() <= 1e-9:
            break
    if curve[0] < 0:
        return 0.0, float(_log_odds(np.average(toxic, weights=weights)))
    return float(curve[0]), float(curve[1])


class Postings:
    """For each term, the columns it occurs in and its weights there: the entries from `starts` to `ends`.

    Several may share their entries, each with a range of columns that begins at `first`.
    """

    def __init__(self, starts: np.ndarray, ends: np.ndarray, columns: np.ndarray, weights: np.ndarray, size: int, first: int = 0):
        self.starts, self.ends, self.columns, self.weights, self.size, self.first = starts, ends, columns, weights, size, first

    def _entries(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the lists of some terms stand, one after the other, and their lengths."""
        starts = self.starts[terms]
        lengths = self.ends[terms] - starts
        return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths), lengths

    def __getitem__(self, terms: np.ndarray) -> np.ndarray:
        """The weights of some terms in all columns."""
        at, lengths = self._entries(terms)
        rows = np.zeros((len(terms), self.size))
        rows[np.repeat(np.arange(len(terms)), lengths), self.columns[at] - self.first] = self.weights[at]
        return rows

    def products(self, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The scalar product of a vector with every column."""
        at, lengths = self._entries(terms)
        return np.bincount(self.columns[at] - self.first, self.weights[at] * np.repeat(values, lengths), self.size)


class Examples:
    """Labelled examples as an inverted index with block maxima.

    The word counts are what is stored and sent; each process makes the index from them on first use.
    """

    def __init__(self, rows: list[tuple[int, str | None, int]], class_weights: tuple[float, float]):
        texts = [plain(r[1]) for r in rows]
        spread = Counter(w for t in texts for w in set(t.split()))
        self.terms = {w: i for i, w in enumerate(sorted(spread))}
        self.idf = np.array([1 + math.log((1 + len(rows)) / (1 + spread[w])) for w in self.terms])
        groups = defaultdict(list)  # equal vectors share a place; as bytes they take a fraction of the memory and sort the same
        for row, text in zip(rows, texts):
            groups[np.array(sorted(self.count(text).items()), ">u4").tobytes()].append(row)
        order = self.counts = sorted(groups, key=lambda g: (max(r[2] for r in groups[g]), g))  # toxic ones in blocks of their own
        self.weight = np.array([[sum(r[2] == label for r in groups[g]) * class_weights[label] for label in (0, 1)] for g in order]).reshape(-1, 2)
        self.class_weights = class_weights
        self.members = [sorted((r[0], r[2]) for r in groups[g]) for g in order]
        self.places = defaultdict(list)  # where the examples with an id are, and their labels
        for place, members in enumerate(self.members):
            for doc_id, label in members:
                self.places[doc_id].append((place, label))
        self._learn_votes()

    def example(self, place: int) -> tuple[np.ndarray, np.ndarray]:
        """Terms and their weights of the examples at a place."""
        return self.weigh(*np.frombuffer(self.counts[place], ">u4").reshape(-1, 2).T)

    @cached_property
    def index(self) -> tuple[Postings, list[Postings], Postings]:
        """The places and weights of each term: in all places, in each block, and the largest weight per block.

        Every Python worker holds one, so all places and the blocks share their entries.
        """
        size = len(self.counts)
        lengths = [len(g) // 8 for g in self.counts]  # a term and its count take four bytes each
        terms, weights = np.empty(sum(lengths), np.int32), np.empty(sum(lengths))
        for place, end in enumerate(np.cumsum(lengths, dtype=np.int64)):
            terms[end - lengths[place]:end], weights[end - lengths[place]:end] = self.example(place)
        order = np.argsort(terms, kind="stable")  # places rise within each term
        places, weights = np.repeat(np.arange(size, dtype=np.int32), lengths)[order], weights[order]
        parts = max(1, -(-size // BLOCK))
        found = np.bincount(terms[order].astype(np.int64) * parts + places // BLOCK, minlength=len(self.terms) * parts)
        bounds = np.concatenate([[0], np.cumsum(found)])  # of the entries of each term in each block
        starts, ends = bounds[:-1].reshape(-1, parts), bounds[1:].reshape(-1, parts)
        blocks = [Postings(starts[:, b], ends[:, b], places, weights, min(BLOCK, size - b * BLOCK), b * BLOCK) for b in range(parts)]
        filled = np.flatnonzero(found)
        highest = np.maximum.reduceat(weights, bounds[filled]) if len(filled) else weights
        of_term = np.concatenate([[0], np.cumsum((found.reshape(-1, parts) > 0).sum(axis=1))])
        block_max = Postings(of_term[:-1], of_term[1:], (filled % parts).astype(np.int32), highest, parts)
        return Postings(starts[:, 0], ends[:, -1], places, weights, size), blocks, block_max

    @property
    def impact(self) -> Postings:
        """The weights of each term in all places."""
        return self.index[0]

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "index"}

    def _learn_votes(self) -> None:
        """Which words lean towards toxic examples, near copies counted once, and the curve of scores."""
        first = [i for i in range(len(self.counts)) if not (self.impact.products(*self.example(i))[:i] >= COPY).any()]
        self.leaning = _leanings(((self.example(i)[0], self.members[i][0][1]) for i in first), len(self.terms))
        self.curve = 1.0, 0.0
        judged = [(self.votes(*self.example(place), own=doc_id), label)
                  for place, members in enumerate(self.members) for label, doc_id in {label: doc_id for doc_id, label in members}.items()]
        shares, toxic = (np.array(x, float) for x in zip(*[(v[0], label) for v, label in judged if v[1]] or [(0.0, 0)]))
        self.curve = fit_curve(shares, toxic, np.array(self.class_weights)[toxic.astype(int)])

    def count(self, text: str) -> dict[int, int]:
        """How often each known word occurs in a plain text."""
        return {self.terms[w]: n for w, n in Counter(text.split()).items() if w in self.terms}

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and their weights."""
        return self.weigh(np.fromiter(counts, np.int64, len(counts)), np.fromiter(counts.values(), np.float64, len(counts)))

    def weigh(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Terms and their weights: damped counts by rarity, length 1."""
        places = terms.astype(np.int64)
        values = np.log1p(counts.astype(np.float64)) * self.idf[places]
        return places, values / (math.sqrt(values @ values) or 1.0)

    def nearest(self, places: np.ndarray, values: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest examples and their cosines, nearest first; equal ones in index order."""
        _, blocks, block_max = self.index
        bounds = block_max.products(places, values)
        found, scores = np.empty(0, np.int64), np.empty(0)
        for b in np.argsort(-bounds, kind="stable"):
            if len(scores) == k and bounds[b] < scores[-1] - 1e-6:
                break
            here = blocks[b].products(places, values)
            least = max(np.partition(here, -k)[-k] if len(here) > k else 0.0, scores[-1] if len(scores) == k else 0.0)
            near = np.flatnonzero(here >= least)
            found, scores = np.concatenate([found, near + int(b) * BLOCK]), np.concatenate([scores, here[near]])
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
        return found, scores

    def votes(self, places: np.ndarray, values: np.ndarray, own: int | None = None) -> tuple[float, list[dict]]:
        """The toxic share of the votes of the nearest examples, and the three nearest of them.
        Examples with the id `own` have no vote."""
        found, similar = self.nearest(places, values)
        weight = self.weight[found]
        for place, label in self.places.get(own, ()):
            weight[found == place, label] -= self.class_weights[label]
        voting = (similar > 0) & (weight.sum(axis=1) > 1e-9)
        found, similar, weight = found[voting], similar[voting], weight[voting]
        if not len(found):  # no word in common with any example
            return 0.0, []
        leaning = self.leaning[places]
        leaning = self.impact.products(places[leaning > 0], (values * leaning)[leaning > 0])[found]
        votes = weight * ((PLAIN_VOTE + leaning) / (np.maximum(0, 1 - similar) + SOFTEN))[:, None]
        evidence = [next(m for m in self.members[i] if m[0] != own) for i in found[:3]]
        return float(votes[:, 1].sum() / votes.sum()), [
            {"doc_id": doc_id, "similarity": float(s), "toxic": label} for (doc_id, label), s in zip(evidence, similar)]

    def score(self, text: str | None, own: int | None = None) -> dict:
        """The probability that a text is toxic, and the three nearest examples without the id `own`."""
        if not self.members:
            return {"score": 0.0, "evidence": []}
        share, evidence = self.votes(*self.vector(self.count(plain(text))), own)
        slope, offset = self.curve
        return {"score": float(1 / (1 + np.exp(-slope * _log_odds(share) - offset))) if evidence else 0.0, "evidence": evidence}


def learn_examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Examples:
    """Learn from a sample of the labelled documents, at most `max_examples` toxic and as many others.

    `labels` has `doc_id` and `toxic` (0 or 1; rows with other values or without a text are left
    out). The sample is a fixed one by hashed id. Votes are weighted to the labels' own balance.
    A task learns from it, so the calling process never holds the texts or the index.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id", F.lit("examples"))
    sample = reduce(DataFrame.union, [known.where(F.col("toxic") == t).orderBy(order, "doc_id").limit(max_examples) for t in (0, 1)])
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where(F.col("text").isNotNull())

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_worker_tools()
        rows = sorted({row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "text", "toxic")])})
        taken = Counter(r[2] for r in rows)
        examples = Examples(rows, tuple(totals.get(t, 0) / max(1, taken[t]) for t in (0, 1)))
        yield pa.record_batch([pa.array([zlib.compress(pickle.dumps(examples))], pa.binary())], ["examples"])

    learned = texts.repartition(1).mapInArrow(learn, "examples binary").first()
    return pickle.loads(zlib.decompress(learned["examples"])) if learned else Examples([], (0.0, 0.0))


def scorer(spark: SparkSession, examples: Examples) -> Callable[[Column, Column], Column]:
    """A column function from texts and ids to a struct of `score` (0 to 1) and `evidence`, the nearest examples.

    Examples with the given id have no say, so no text is judged by its own label; a null id leaves
    out none. Texts without a word of any example, also null and empty ones, score 0 without evidence.
    """
    shared = spark.sparkContext.broadcast(examples)

    @F.arrow_udf("score double, evidence array<struct<doc_id: long, similarity: double, toxic: int>>")
    def score(texts: pa.Array, ids: pa.Array) -> pa.Array:
        drop_worker_tools()
        return pa.array([shared.value.score(t.as_py(), i.as_py()) for t, i in zip(texts, ids)], ARROW_RESULT)

    return score


def held_out() -> Column:
    """Whether a document is kept from learning: a fifth of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, from labels of documents that aren't held out."""
    docs = read_table(spark, root, "documents")
    examples = learn_examples(docs, read_table(spark, root, "labels").where(~held_out()))
    scored = docs.select("doc_id", scorer(spark, examples)(F.col("text"), F.col("doc_id")).alias("s")).select("doc_id", "s.*")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence")
