"""Loads that touch some years only, archived years and expired snapshots."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from radarwatch.plans import  stored_fact
from radarwatch.plans.snapshots import SnapshotStore

FACT, COUNTS, ARCHIVE = stored_fact.FACT_TABLE, stored_fact.COUNTS_TABLE, stored_fact.ARCHIVE_TABLE
LOADED = datetime(2027, 6, 1)  # after every change in the test tables


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def one_id(sources, where):
    fact = sources.expected()
    return fact.where(where).where("observation_id != '9999999999'").agg(F.min("observation_id")).first()[0]


def test_folders_of_earlier_runs_are_listed_and_left(spark, tmp_path, monkeypatch):
    from radarwatch.plans import snapshots
    store = SnapshotStore(spark, str(tmp_path))
    for n in range(2):
        snapshots.publish_snapshot(store, FACT, spark.range(n + 1), lambda _: {})
    monkeypatch.setattr(snapshots, "_made", set())
    old = store.table_path(store.history()[0][1], FACT)
    assert store.expire(1) == [old]
    assert spark.read.parquet(old).count() == 1
