"""The command-line entry point runs a job and writes its result to a new folder."""

import pytest

from radarwatch.__main__ import job_names, main


def test_every_registered_kind_of_job_is_listed():
    names = job_names()
    assert {"build_fact", "kpi_trend_monthly", "refresh_full", "stream_fact_upsert"} <= set(names)
    assert not {"data_as_of", "file_sources"} & set(names)


def test_cli_writes_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "trend")
    assert main(["kpi_trend_yearly", f"{data_dir}/sf0.001", "--out", out], spark) == 0
    written = spark.read.parquet(out)
    assert written.columns[0] == "label" and written.count() >= 1
    with pytest.raises(Exception):
        main(["kpi_trend_yearly", f"{data_dir}/sf0.001", "--out", out], spark)
