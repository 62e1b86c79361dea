"""Screening rules, trusted SELECTs and answering model-written statements."""

import json
from collections import Counter

import pytest

from radarwatch.operators import adhoc
from radarwatch.plans import jobs


def screen(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "candidate_id bigint, response string")
    return [(r.sql, r.is_valid, r.reason) for r in adhoc.screen_sql(df).orderBy("candidate_id").collect()]


def test_screen_rules_in_order(spark):
    # All statements below are made up for the test.
    got = screen(spark, [
        None,
        "  \t\n ",
        "```sql\nSELECT 1 FROM analytic_table\n```",
        "with t as (select 1) select * from t",
        "SELECT 1; DROP TABLE rc_cache; delete from x",
        "SELECT x FROM public.analytic_table JOIN etl_runs ON 1=1 JOIN Etl_Runs ON 1=1 join scene on 1=1",
        "select note from rc_cache where note = 'CANNOT_ANSWER'",
        "select a.x from analytic_table a, etl_runs r",
        "select updated_at from rc_cache",
        "SELECT replace(a, 'b', 'c') FROM analytic_table",
    ])
    assert got[0] == ("", False, "Empty SQL")
    assert got[1] == ("", False, "Empty SQL")
    assert got[2] == ("SELECT 1 FROM analytic_table", True, "ok")
    assert got[3][2] == "Only SELECT queries are allowed"
    assert got[4][2] == "Blocked keyword detected: 'drop'"
    assert got[5][2] == "Query references disallowed table(s): etl_runs, scene"
    assert got[6][2] == "The model could not answer this question with the available schema"
    assert got[7][1] is True  # a comma join is not inspected by the screen
    assert got[8] == ("select updated_at from rc_cache", True, "ok")
    assert got[9][2] == "Blocked keyword detected: 'replace'"


def test_run_select_caps_rows_and_raises_errors(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = jobs.run_select(spark, root).collect()
    fact = Counter(tuple(r) for r in jobs.fact_table(spark, root)
                   .select("observation_id", "product_name", "product_status").collect())
    assert len(got) == 500
    assert not Counter(tuple(r) for r in got) - fact
    with pytest.raises(Exception):
        jobs.run_select(spark, root, "SELECT no_such_column FROM analytic_table").collect()


def test_ai_query_runs_each_valid_statement_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    answers = jobs.ai_query(spark, root).collect()
    verdicts = jobs.screen_sql(spark, root).where("is_valid").collect()
    asked = Counter(v.sql for v in verdicts)
    by_sql = {}
    for a in answers:
        by_sql.setdefault(a.sql, []).append(a)
    assert set(by_sql) == set(asked)
    for sql, rows in by_sql.items():
        assert {r.candidates for r in rows} == {asked[sql]}
        if rows[0].error is None:
            expected = jobs.run_select(spark, root, sql).count()
            assert sorted(r.row_no for r in rows) == list(range(1, expected + 1))
            assert all(isinstance(json.loads(r.json), dict) for r in rows)
    names = [json.loads(r.json) for r in by_sql.get("SELECT DISTINCT product_name FROM analytic_table ORDER BY 1", [])]
    if names:
        assert [n["product_name"] for n in sorted(names, key=lambda d: (d["product_name"] is None, d["product_name"] or ""))][:8] == \
            sorted(["RIFG", "RUNW", "GCOV", "GSLC", "RSLC", "GOFF", "GUNW", "ROFF"])


def test_sources_are_joined_once_however_many_tables_a_statement_names(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    plan = lambda sql: jobs.run_select(spark, root, sql)._jdf.queryExecution().optimizedPlan().toString()
    assert plan("SELECT count(*) FROM analytic_table").count("Join Inner") == 1
    for sql in ("SELECT * FROM rc_cache", "SELECT 1 FROM analytic_table a JOIN rc_cache r ON a.ssar_config_id = r.rc_id"):
        assert "cop_observation" not in plan(sql) and "corner1_lat" not in plan(sql)
    assert jobs.run_select(spark, root, "SELECT * FROM rc_cache", 9999).count() == jobs.config_rollup(spark, root).count()
