"""Ad-hoc questions: screening model-written SQL, running trusted SELECTs, sample questions.

The screen is a lint over a table of statements, all built-in string expressions; it is not
a security boundary (Spark SQL can also read paths or call reflection), so `run_select` is
for trusted callers only.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarwatch.operators.search import search_order

# Whole words that make a statement a write or DDL, as the screen checks them.
BLOCKED_KEYWORDS: tuple[str, ...] = (
    "insert", "update", "delete", "drop", "truncate", "alter", "create", "grant", "revoke",
    "replace", "copy", "vacuum", "analyze", "reindex",
)

# Tables that statements run over.
FACT_VIEW, ROLLUP_VIEW = "analytic_table", "rc_cache"

# The only tables a screened statement may name after FROM or JOIN.
ALLOWED_TABLES: tuple[str, ...] = ("analytic_table", "rc_cache", "public.analytic_table", "public.rc_cache")

# Verdict texts of the screen, in rule order.
EMPTY_SQL = "Empty SQL"
ONLY_SELECT = "Only SELECT queries are allowed"
BLOCKED_PREFIX = "Blocked keyword detected: "
DISALLOWED_PREFIX = "Query references disallowed table(s): "
CANNOT_ANSWER = "The model could not answer this question with the available schema"
CANNOT_ANSWER_TOKEN = "cannot_answer"

# White space as a Python `str.strip()` sees it: Unicode spaces plus the ASCII separators.
_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\p{Z}]"
_TRIM = rf"(?U)^{_WS}+|{_WS}+$"
_KEYWORD = r"(?U)\b(" + "|".join(BLOCKED_KEYWORDS) + r")\b"
_TABLE_NAME = r"(?U)(?:from|join)\s+([\w.]+)"

DEFAULT_MAX_ROWS = 500


def clean_statement(response) -> "F.Column":
    """Model output without code fences (```sql and ```), trimmed; NULL becomes ''."""
    text = F.replace(F.replace(F.coalesce(response, F.lit("")), F.lit("```sql"), F.lit("")), F.lit("```"), F.lit(""))
    return F.regexp_replace(text, _TRIM, "")


def screen_sql(candidates: DataFrame, response_col: str = "response", id_col: str = "candidate_id") -> DataFrame:
    """One verdict per statement: cleaned `sql`, `is_valid` and the first failing rule's `reason`."""
    sql = F.col("sql")
    low = F.lower(sql)
    keyword = F.regexp_extract(low, _KEYWORD, 1)
    names = F.regexp_extract_all(low, F.lit(_TABLE_NAME), 1)
    bad = F.array_distinct(F.filter(names, lambda n: ~n.isin(*ALLOWED_TABLES)))
    reason = (
        F.when(sql == F.lit(""), F.lit(EMPTY_SQL))
        .when(~low.startswith("select"), F.lit(ONLY_SELECT))
        .when(keyword != F.lit(""), F.concat(F.lit(BLOCKED_PREFIX + "'"), keyword, F.lit("'")))
        .when(F.size(bad) > 0, F.concat(F.lit(DISALLOWED_PREFIX), F.array_join(bad, ", ")))
        .when(low.contains(CANNOT_ANSWER_TOKEN), F.lit(CANNOT_ANSWER))
        .otherwise(F.lit("ok"))
    )
    return (
        candidates.select(id_col, clean_statement(F.col(response_col)).alias("sql"))
        .select(id_col, "sql", (reason == F.lit("ok")).alias("is_valid"), reason.alias("reason"))
    )


def unqualified(sql: str) -> str:
    """The statement with `public.` taken off the served tables, which are temporary views."""
    return re.sub(r"(?i)\bpublic\s*\.\s*(?=(?:analytic_table|rc_cache)\b)", "", sql)


def run_select(spark: SparkSession, sql: str, tables: dict[str, DataFrame], max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Run a trusted Spark SQL statement over `tables` (registered as temporary views, e.g.
    analytic_table and rc_cache) and return at most `max_rows` of its rows."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(unqualified(sql)).limit(max_rows)


def example_distinct_observations(fact: DataFrame) -> DataFrame:
    """Sample question: distinct non-NULL observation ids."""
    return fact.agg(F.count_distinct("observation_id").alias("total"))


def example_rifg_l0_completed(fact: DataFrame, limit: int = 100) -> DataFrame:
    """Sample question: the first `limit` RIFG rows with L0 completed, in search order."""
    rows = fact.where((F.col("product_name") == F.lit("RIFG")) & (F.lower("l0_status") == F.lit("completed")))
    return (rows.orderBy(*search_order(tuple(fact.columns))).limit(limit)
            .select("observation_id", "product_name", "l0_status", "cmd_ssar_start_datetime"))


def example_product_names(fact: DataFrame, limit: int = 100) -> DataFrame:
    """Sample question: distinct product names ascending, NULL last, at most `limit`."""
    return (fact.select("product_name").distinct()
            .orderBy(F.col("product_name").asc_nulls_last()).limit(limit))


ANSWER_SCHEMA = "sql string, candidates bigint, row_no int, json string, error string"


def answer_candidates(spark: SparkSession, candidates: DataFrame, tables: dict[str, DataFrame],
                      out_dir: str, max_rows: int = DEFAULT_MAX_ROWS, parallelism: int = 8) -> DataFrame:
    """Screen every candidate, then run each distinct valid statement once over `tables`.

    Each statement's first `max_rows` rows are written as JSON records to its own folder below
    `out_dir`; a statement that fails to analyse or to run gives one row with its error, and
    the others still run. Output: one row per result row (sql, how many candidates asked it,
    row_no, json, error). Repeated texts run once, and candidates are counted per text rather
    than collected, so a statement asked by a third of all candidates costs the same as any other.
    """
    from radarwatch.operators.export import to_json_records

    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    statements = (screen_sql(candidates).where(F.col("is_valid"))
                  .groupBy("sql").agg(F.count(F.lit(1)).alias("candidates")))
    def run(item):
        n, row = item
        try:
            result = to_json_records(spark.sql(unqualified(row["sql"])).limit(max_rows))
            (result.select(F.lit(row["sql"]).alias("sql"), F.lit(row["candidates"]).cast("bigint").alias("candidates"),
                           "row_no", "json", F.lit(None).cast("string").alias("error"))
             .write.parquet(f"{out_dir}/s{n:06d}"))
            return None
        except Exception as exc:
            message = f"{type(exc).__name__}: {exc}".splitlines()[0]
            return (row["sql"], int(row["candidates"]), None, None, message)

    # Statements are independent queries; Spark runs jobs submitted from several threads
    # together. They reach the driver one partition at a time, with a bounded number in flight.
    errors: list[tuple] = []
    answered = 0
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        pending = []
        for item in enumerate(statements.toLocalIterator()):
            pending.append(pool.submit(run, item))
            if len(pending) >= 4 * parallelism:
                done = pending.pop(0).result()
                errors.extend([done] if done else [])
                answered += done is None
        for future in pending:
            done = future.result()
            errors.extend([done] if done else [])
            answered += done is None
    failed = spark.createDataFrame(errors, ANSWER_SCHEMA)
    if answered == 0:
        return failed
    answered = spark.read.schema(ANSWER_SCHEMA).parquet(f"{out_dir}/s*")
    return answered.unionByName(failed)
