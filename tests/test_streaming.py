"""Streaming jobs over real test rows delivered in many small files, in shuffled order,
with a stop and restart midway; the end state must equal the batch result."""

import os

import pytest
from pyspark.sql import functions as F
from radarwatch.plans import jobs
from tests.compare import rows_of


def split_into_files(spark, src, table, dest, parts, seed):
    """Write `table` as `parts` files in a random row order (a made-up delivery order)."""
    df = spark.read.parquet(f"{src}/{table}.parquet")
    df.orderBy(F.rand(seed)).repartition(parts).write.mode("overwrite").parquet(f"{dest}/{table}.parquet")


@pytest.fixture(scope="module")
def batched_root(spark, data_dir, tmp_path_factory):
    src = f"{data_dir}/odd"
    dest = str(tmp_path_factory.mktemp("batched"))
    split_into_files(spark, src, "cop_observation", dest, 3, 1)
    split_into_files(spark, src, "scene", dest, 4, 2)
    split_into_files(spark, src, "sql_candidates", dest, 3, 3)
    for name in ("etl_runs", "column_types", "session_observation"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{dest}/{name}.parquet")
    return dest, src


def test_sql_screening_stream_writes_each_verdict_once(spark, batched_root, tmp_path):
    root, src = batched_root
    state = str(tmp_path / "q")
    first = jobs.stream_sql_screening(spark, root, state, 1)
    again = jobs.stream_sql_screening(spark, root, state, 1)
    expected = jobs.screen_sql(spark, src)
    assert again.count() == first.count() == expected.count()
    assert again.select("candidate_id").distinct().count() == expected.count()
    assert rows_of(again.collect()) == rows_of(expected.collect())
