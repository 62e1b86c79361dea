"""Streaming product status counts: scenes stream in against the observation table.

With the observations fixed, each scene's fact rows depend on that scene alone, so a batch's
rows are counted per (product, status, observation) and added to a bucketed count table;
the breakdown (rows and distinct observations per product and status) is a small aggregate
over that table. NULL statuses are keys like any other.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radarwatch.operators.fact import clean_observations, product_rows, since_watermark
from radarwatch.schema import DEFAULT_SINCE
from radarwatch.streaming.tables import DEFAULT_BUCKETS, BucketedTable, add_counts

KEYS = ("product_name", "product_status", "observation_id")
COUNT_SCHEMA = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("product_status", T.StringType()),
    T.StructField("observation_id", T.StringType()),
    T.StructField("count", T.LongType()),
])


class StatusCounts:
    """foreachBatch handler adding each scene batch's product rows to the count table."""

    def __init__(self, spark: SparkSession, root: str, observations: DataFrame,
                 since: datetime | str = DEFAULT_SINCE, buckets: int = DEFAULT_BUCKETS):
        self.kept = clean_observations(since_watermark(observations, since)).select("observation_id")
        self.table = BucketedTable(spark, f"{root.rstrip('/')}/status_counts", COUNT_SCHEMA, KEYS, buckets)

    def __call__(self, scenes: DataFrame, batch_id: int) -> None:
        last = self.table.last_batch()
        if last is not None and batch_id <= last:
            return
        rows = (scenes.where(F.col("track").isNotNull())
                .join(self.kept, "observation_id", "inner")
                .select("observation_id", F.inline(product_rows())))
        partial = rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("count"))
        self.table.update(batch_id, partial, add_counts(partial, KEYS))

    def breakdown(self) -> DataFrame:
        return (self.table.read().groupBy("product_name", "product_status")
                .agg(F.sum("count").cast("bigint").alias("count"),
                     F.count(F.lit(1)).alias("unique_observations")))
