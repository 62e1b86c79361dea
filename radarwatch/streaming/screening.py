"""Streaming SQL screening: each model-written statement is screened once as it arrives.

Screening is a row-local projection, so the stream needs no state; the Parquet file sink
commits each micro-batch's files with the query checkpoint, so a restart neither repeats
nor loses a verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from radarwatch.operators.adhoc import screen_sql


def start_screening(candidates: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None):
    verdicts = screen_sql(candidates)
    writer = (verdicts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(out)
