"""Source reads and staging casts on small hand-made tables."""

from datetime import datetime
from decimal import Decimal

import pytest
from radarwatch.sources.tables import Source, read_source


def test_missing_table_is_an_error(spark, data_dir):
    with pytest.raises(Exception):
        read_source(spark, Source(name="mariadb", root=f"{data_dir}/sf0.001"), "no_such_table").collect()


def test_further_declared_tables_are_staged_too(spark, tmp_path):
    from radarwatch.plans import jobs
    declared = [("mysql", "scene"), ("mysql", "strip"), ("mariadb", "lobinfo")]
    spark.createDataFrame(declared, "source string, table_name string").write.parquet(f"{tmp_path}/column_types.parquet")
    for name in ("strip", "undeclared"):
        spark.range(1).write.parquet(f"{tmp_path}/{name}.parquet")
    tables = {source.name: source.tables for source in jobs.file_sources(spark, str(tmp_path))}
    assert tables == {"mysql": (*jobs.SOURCE_TABLES, "strip"), "mariadb": jobs.SOURCE_TABLES}
