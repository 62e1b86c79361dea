"""Reading and keeping tables, and small tools the text operators share."""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radarwatch.session import work_dir

#: Characters that separate words: space and the control characters tab to carriage return.
WORD_BREAKS = " \t\n\x0b\x0c\r"

_tools: list = []  # functions that keep what they made for the next tasks of the same Python worker


def worker_tool(most: int) -> Callable[[Callable], Callable]:
    """Let a function keep up to `most` of its results for later tasks, until other work needs the memory."""
    def keeping(make: Callable) -> Callable:
        _tools.append(lru_cache(most)(make))
        return _tools[-1]

    return keeping


def drop_worker_tools() -> None:
    """Free what earlier tasks have left in this Python worker, which outlives the query it was started for."""
    if any(tool.cache_info().currsize for tool in _tools):
        for tool in _tools:
            tool.cache_clear()
        gc.collect()  # tools may refer to themselves
    pa.default_memory_pool().release_unused()


def send_few_texts(spark: SparkSession, rows: int = 1000) -> None:
    """Let Python workers get at most so many rows at a time: texts can be long, and a worker holds
    a whole batch with its results."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table `name` below the folder `root`."""
    send_few_texts(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once into the cluster's shared folder and read it back.

    Later steps start from the files, so a lost executor costs a reread and no recomputation.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text: what lies between the characters of WORD_BREAKS. Null gives none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), WORD_BREAKS[1:], " " * (len(WORD_BREAKS) - 1))
    return F.array_remove(F.split(spaced, " "), "")


def local_path(path: str) -> str:
    """A tokenizer file's path on the machine that runs this, with $VARIABLES filled in there."""
    return os.path.expandvars(path)


def pieces(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
