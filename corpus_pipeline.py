"""A training corpus from raw documents: filter, deduplicate, mix and tokenize.

Each stage takes the documents that the one before it left, and all but the last return the same
columns. `run` writes every stage's result to the shared folder and starts the next from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarwatch.llm import bpe_codec, jaccard, mixing, quality, toxicity
from radarwatch.llm.common import keep, read_table, send_few_texts

TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.json"


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below the toxicity threshold, judged by the labelled ones among them.
    Here a document's own label has a say."""
    examples = toxicity.learn_examples(docs, read_table(spark, root, "labels"))
    score = toxicity.scorer(spark, examples)(F.col("text"), F.lit(None).cast("long"))["score"]
    return docs.where(score < toxicity.TOXIC)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the minimum rules and are no outliers in their language and source."""
    return quality.quality_verdicts(docs, whole=True).where("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows that repeat an id count as one document. Rows without an id can't be named and stay.
    """
    groups = jaccard.similar_groups(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target weights."""
    return mixing.repeat_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, with the text as it decodes from them."""
    send_few_texts(spark)
    encoded = docs.select("doc_id", "lang", "source", bpe_codec.round_trip(TOKENIZER)(F.col("text")).alias("t")).select("doc_id", "lang", "source", "t.*")
    return encoded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                          F.col("decoded").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_by_weight),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table `documents` below `root`."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
