"""Reference SQL (DuckDB dialect) of the jobs in `radarwatch.plans.jobs`, over the source
tables registered as views under their own names.

Each statement is written the plain way (UNION ALL branches, string MAX, joins of separate
aggregates, recursive walks), independently of the Spark plans, so tests can compare the
two. The parameters are those the jobs use by default.
"""

from __future__ import annotations

from radarwatch.operators.fact import fact_reference_sql
from radarwatch.schema import FACT_COLUMNS, ID_COLUMNS, PRODUCTS

FLOOR = "1999-12-31 23:55:00"
FACT_SQL = fact_reference_sql(FLOOR)
AS_OF_SQL = "(SELECT max(modified_date) FROM cop_observation)"

# The jobs' example filter set: start from 2026-01-01, L0 status 'completed' in any case.
EXAMPLE_FILTER_SQL = "cmd_ssar_start_datetime >= TIMESTAMP '2026-01-01 00:00:00' AND lower(l0_status) = 'completed'"

CLEAN_OBSERVATIONS_BODY_SQL = (
    "SELECT replace(refobs_id, 'oid_', '') AS observation_id, cmd_ssar_start_datetime, cmd_ssar_end_datetime, "
    "ssar_config_id, datatake_id, lob_status AS l0_status, dumping_orbit AS dump_orbit FROM cop_observation"
)

SEARCH_ORDER_SQL = (
    "cmd_ssar_start_datetime DESC NULLS FIRST, observation_id ASC NULLS LAST, product_name ASC NULLS LAST, "
    "track ASC NULLS LAST, frame ASC NULLS LAST, obs_key ASC NULLS LAST, product_workorder_id ASC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in FACT_COLUMNS if c not in (
        "cmd_ssar_start_datetime", "observation_id", "product_name", "track", "frame", "obs_key",
        "product_workorder_id"))
)

SEARCH_LAYOUT_SQL = "observation_id AS REFOBS_ID, " + ", ".join(
    c for c in FACT_COLUMNS if c not in ("observation_id", "obs_key"))

# Period labels of a timestamp column `ts`.
LABEL_SQL = {
    "till_now": "'All Time'",
    "daily": "strftime({ts}, '%Y-%m-%d')",
    "weekly": "lpad(CAST(isoyear({ts}) AS VARCHAR), 4, '0') || '-' || lpad(CAST(week({ts}) AS VARCHAR), 2, '0')",
    "monthly": "strftime({ts}, '%Y-%m')",
    "yearly": "strftime({ts}, '%Y')",
}


def label_sql(period: str, ts: str = "cmd_ssar_start_datetime") -> str:
    return LABEL_SQL[period].format(ts=ts)


def with_fact(body: str, fact_sql: str = FACT_SQL) -> str:
    return f"WITH fact AS ({fact_sql}) {body}"


def fact_filtered(where: str) -> str:
    return f"SELECT * FROM ({FACT_SQL}) WHERE {where}"


# Units with the greatest lower-cased status of each required product (string MAX).
UNITS_SQL = (
    "SELECT {keys}observation_id, track, frame, "
    "max(CASE WHEN product_name = 'RSLC' THEN lower(product_status) END) AS rslc_status, "
    "max(CASE WHEN product_name = 'GSLC' THEN lower(product_status) END) AS gslc_status, "
    "max(CASE WHEN product_name = 'GCOV' THEN lower(product_status) END) AS gcov_status "
    "FROM {src} GROUP BY ALL"
)
SUCCESS_SQL = "coalesce(rslc_status = 'completed' AND gslc_status = 'completed' AND gcov_status = 'completed', false)"


def summary_kpis_sql(src: str = "fact", fact_sql: str = FACT_SQL) -> str:
    """The eight KPIs as separate scalar subqueries over `src`."""
    units = UNITS_SQL.format(keys="", src=src)
    return with_fact(
        f", units AS ({units}) SELECT "
        "(SELECT count(*) FROM units) AS observation_count, "
        f"(SELECT count(DISTINCT sess_id) FROM {src}) AS session_count, "
        f"(SELECT count(DISTINCT datatake_id) FROM {src}) AS datatake_count, "
        f"(SELECT count(*) FROM (SELECT DISTINCT observation_id, track, frame, ssar_config_id FROM {src} "
        "WHERE ssar_config_id IS NOT NULL)) AS rc_count, "
        f"(SELECT CAST(sum(CASE WHEN lower(l0_status) = 'completed' THEN 1 ELSE 0 END) AS BIGINT) FROM {src}) "
        "AS l0_success_count, "
        f"(SELECT CAST(sum(CASE WHEN lower(l0_status) = 'not completed' THEN 1 ELSE 0 END) AS BIGINT) FROM {src}) "
        "AS l0_failed_count, "
        f"(SELECT count(*) FROM units WHERE {SUCCESS_SQL}) AS dpgs_success_count, "
        f"(SELECT count(*) FROM units WHERE NOT {SUCCESS_SQL}) AS dpgs_failed_count",
        fact_sql,
    )


def filtered_kpis_sql(where: str) -> str:
    return summary_kpis_sql("filtered").replace(
        "WITH fact AS (", "WITH fact AS (", 1).replace(
        ", units AS (", f", filtered AS (SELECT * FROM fact WHERE {where}), units AS (", 1)


def kpi_trend_sql(period: str, where: str = "TRUE") -> str:
    """Per label: L0 sums, unit success/failure and distinct unit-config pairs, joined on label."""
    label = label_sql(period)
    units = UNITS_SQL.format(keys="label, ", src="f")
    return with_fact(
        f", f AS (SELECT *, {label} AS label FROM fact WHERE cmd_ssar_start_datetime IS NOT NULL AND {where}), "
        f"units AS ({units}), "
        "l0 AS (SELECT label, CAST(sum(CASE WHEN lower(l0_status) = 'completed' THEN 1 ELSE 0 END) AS BIGINT) AS ok, "
        "CAST(sum(CASE WHEN lower(l0_status) = 'not completed' THEN 1 ELSE 0 END) AS BIGINT) AS bad FROM f GROUP BY label), "
        "rc AS (SELECT label, count(*) AS n FROM (SELECT DISTINCT label, observation_id, track, frame, ssar_config_id "
        "FROM f WHERE ssar_config_id IS NOT NULL) GROUP BY label), "
        f"u AS (SELECT label, count(*) AS n, count(*) FILTER (WHERE {SUCCESS_SQL}) AS ok FROM units GROUP BY label) "
        "SELECT u.label, l0.ok AS l0_success_count, l0.bad AS l0_failed_count, u.ok AS dpgs_success_count, "
        "u.n - u.ok AS dpgs_failed_count, coalesce(rc.n, 0) AS rc_count, u.n AS observation_count "
        "FROM u JOIN l0 USING (label) LEFT JOIN rc USING (label) ORDER BY u.label"
    )


def period_counts_sql(period: str, name: str = "label") -> str:
    label = label_sql(period)
    return with_fact(f"SELECT {label} AS {name}, count(*) AS count FROM fact "
                     f"WHERE cmd_ssar_start_datetime IS NOT NULL GROUP BY 1 ORDER BY 1")


def config_rollup_sql() -> str:
    branches = " UNION ALL ".join(
        f"SELECT '{p}' AS period_type, {label_sql(p)} AS period_label, ssar_config_id AS rc_id, count(*) AS count, "
        f"{AS_OF_SQL} AS updated_at FROM fact WHERE cmd_ssar_start_datetime IS NOT NULL GROUP BY 1, 2, 3"
        for p in ("monthly", "weekly", "yearly"))
    return with_fact(branches)


def snapshot_summary_sql() -> str:
    return with_fact(
        "SELECT count(DISTINCT observation_id) AS observation_count, count(DISTINCT sess_id) AS session_count, "
        "count(DISTINCT datatake_id) AS datatake_count, count(DISTINCT ssar_config_id) AS rc_count, "
        "count(*) FILTER (WHERE l0_status = 'Completed') AS l0_success_count, "
        "count(*) FILTER (WHERE l0_status IS NOT NULL AND l0_status <> 'Completed') AS l0_failed_count, "
        "count(*) FILTER (WHERE product_status = 'Completed') AS dpgs_success_count, "
        "count(*) FILTER (WHERE product_status IS NOT NULL AND product_status <> 'Completed') AS dpgs_failed_count, "
        f"{AS_OF_SQL} AS computed_at FROM fact"
    )


PRODUCT_STATUS_SQL = ("SELECT product_name, product_status, count(*) AS count, "
                      "count(DISTINCT observation_id) AS unique_observations FROM fact "
                      "WHERE product_name IS NOT NULL GROUP BY 1, 2")
CYCLE_SUMMARY_BODY_SQL = ("SELECT cycle_no, count(DISTINCT observation_id) AS observations, "
                     "count(DISTINCT datatake_id) AS datatakes, "
                     "count(*) FILTER (WHERE l0_status = 'Completed') AS l0_completed, "
                     "min(cmd_ssar_start_datetime) AS cycle_start, max(cmd_ssar_start_datetime) AS cycle_end "
                     "FROM fact WHERE cycle_no IS NOT NULL GROUP BY cycle_no")

WKT_SQL = "'POLYGON((' || " + " || ',' || ".join(
    f"CAST(corner{i}_lon AS VARCHAR) || ' ' || CAST(corner{i}_lat AS VARCHAR)" for i in (1, 3, 4, 2, 1)) + " || '))'"


def footprints_sql(where: str = "TRUE") -> str:
    return with_fact(
        "SELECT observation_id, wkt_polygon FROM (SELECT observation_id, wkt_polygon, row_number() OVER ("
        "PARTITION BY observation_id ORDER BY track ASC NULLS LAST, frame ASC NULLS LAST, wkt_polygon ASC NULLS LAST"
        f") AS rn FROM fact WHERE wkt_polygon IS NOT NULL AND {where}) WHERE rn = 1 ORDER BY observation_id"
    )


def footprint_vertices_sql() -> str:
    return with_fact(
        ", fp AS (SELECT observation_id, wkt_polygon FROM (SELECT observation_id, wkt_polygon, row_number() OVER ("
        "PARTITION BY observation_id ORDER BY track ASC NULLS LAST, frame ASC NULLS LAST, wkt_polygon ASC NULLS LAST"
        ") AS rn FROM fact WHERE wkt_polygon IS NOT NULL) WHERE rn = 1), "
        "parts AS (SELECT observation_id, string_split(regexp_extract(wkt_polygon, 'POLYGON\\(\\((.*)\\)\\)', 1), ',') "
        "AS p FROM fp), "
        "v AS (SELECT observation_id, CAST(generate_subscripts(p, 1) AS INTEGER) AS vertex_no, unnest(p) AS part FROM parts) "
        "SELECT observation_id, vertex_no, TRY_CAST(split_part(trim(part), ' ', 1) AS DOUBLE) AS lon, "
        "TRY_CAST(split_part(trim(part), ' ', 2) AS DOUBLE) AS lat FROM v"
    )


def unwrap_longitudes_sql() -> str:
    verts = footprint_vertices_sql()[len("WITH fact AS ("):]
    return (
        "WITH RECURSIVE fact AS (" + verts.replace(
            "SELECT observation_id, vertex_no, TRY_CAST", ", vv AS (SELECT observation_id, vertex_no, TRY_CAST", 1)
        + "), u AS (SELECT observation_id, vertex_no, lon, lat FROM vv WHERE vertex_no = 1 UNION ALL "
        "SELECT vv.observation_id, vv.vertex_no, CASE "
        "WHEN vv.lon - u.lon > 180 THEN vv.lon - ceil((vv.lon - u.lon - 180.0) / 360.0) * 360.0 "
        "WHEN u.lon - vv.lon > 180 THEN vv.lon + ceil((u.lon - vv.lon - 180.0) / 360.0) * 360.0 "
        "ELSE vv.lon END, vv.lat FROM u JOIN vv ON vv.observation_id = u.observation_id "
        "AND vv.vertex_no = u.vertex_no + 1) SELECT * FROM u"
    )


def screen_sql_sql() -> str:
    kw = "insert|update|delete|drop|truncate|alter|create|grant|revoke|replace|copy|vacuum|analyze|reindex"
    allowed = "'analytic_table', 'rc_cache', 'public.analytic_table', 'public.rc_cache'"
    return (
        "WITH c AS (SELECT candidate_id, regexp_replace(replace(replace(coalesce(response, ''), '```sql', ''), "
        "'```', ''), '^\\s+|\\s+$', '', 'g') AS sql FROM sql_candidates), "
        f"d AS (SELECT *, lower(sql) AS low, regexp_extract(lower(sql), '\\b({kw})\\b', 1) AS kw, "
        "regexp_extract_all(lower(sql), '(?:from|join)\\s+([\\w.]+)', 1) AS names FROM c), "
        f"e AS (SELECT *, list_filter(names, lambda x: x NOT IN ({allowed})) AS bad FROM d), "
        "f AS (SELECT *, list_filter(bad, lambda x, i: list_position(bad, x) = i) AS bad1 FROM e), "
        "g AS (SELECT candidate_id, sql, CASE WHEN sql = '' THEN 'Empty SQL' "
        "WHEN NOT starts_with(low, 'select') THEN 'Only SELECT queries are allowed' "
        "WHEN kw <> '' THEN 'Blocked keyword detected: ''' || kw || '''' "
        "WHEN len(bad1) > 0 THEN 'Query references disallowed table(s): ' || array_to_string(bad1, ', ') "
        "WHEN contains(low, 'cannot_answer') THEN "
        "'The model could not answer this question with the available schema' ELSE 'ok' END AS reason FROM f) "
        "SELECT candidate_id, sql, reason = 'ok' AS is_valid, reason FROM g"
    )


def unpivot_products_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT id AS scene_id, observation_id, track, frame, '{p}' AS product_name, "
        f"produce{p}_workorder_id AS product_workorder_id, produce{p}_Gen_status AS product_status "
        "FROM scene WHERE track IS NOT NULL" for p in PRODUCTS)


# Building blocks of the statements below.
_FLOOR = f"TIMESTAMP '{FLOOR}'"
_KEPT = f"SELECT * FROM ({CLEAN_OBSERVATIONS_BODY_SQL}) WHERE cmd_ssar_start_datetime >= {_FLOOR}"
_ZERO = "CASE WHEN starts_with({c}, '0000-00-00') THEN NULL ELSE {c} END"
_FACT_COLS = ", ".join(FACT_COLUMNS)
_SESSIONS_FACT = (
    with_fact(
        ", s AS (SELECT replace(refobs_id, 'oid_', '') AS observation_id, min(sess_id) AS sess_id "
        "FROM session_observation WHERE sess_id IS NOT NULL GROUP BY 1) "
        "SELECT " + ", ".join("s.sess_id" if c == "sess_id" else f"f.{c}" for c in FACT_COLUMNS)
        + " FROM fact f LEFT JOIN s ON s.observation_id = f.observation_id")
)
_CONFORM_COLS = (
    ", ".join(
        (f"CAST({_ZERO.format(c=c)} AS TIMESTAMP) AS {c}" if c in ("ref_start_datetime", "ref_end_datetime") else c)
        for c in ("id", "file_id", "refobs_id", "obs_type", "priority", "ref_start_datetime", "ref_end_datetime",
                  "lsar_config_id", "cmd_lsar_start_datetime", "cmd_lsar_end_datetime", "ssar_config_id",
                  "cmd_ssar_start_datetime", "cmd_ssar_end_datetime", "datatake_id", "lob_status", "adif_status",
                  "num_scenes", "img_cal_type", "dumping_orbit", "imaging_orbit", "strip_number", "modified_date"))
)
_STAGED = (
    "(SELECT 'cop_observation' AS table_name, count(*) AS n FROM cop_observation UNION ALL "
              "SELECT 'scene', count(*) FROM scene UNION ALL SELECT 'session_observation', count(*) "
              "FROM session_observation)"
)
_ROLLUP_ROWS = (
    " + ".join(
        f"(SELECT count(*) FROM (SELECT DISTINCT {label_sql(p)}, ssar_config_id FROM fact "
        "WHERE cmd_ssar_start_datetime IS NOT NULL))" for p in ("monthly", "weekly", "yearly"))
)
_SUMMARY_ROWS = (
    "'snapshot_summary' AS n, 1 AS c UNION ALL SELECT 'product_status_breakdown', (SELECT count(*) FROM "
        "(SELECT DISTINCT product_name, product_status FROM fact WHERE product_name IS NOT NULL)) UNION ALL "
        "SELECT 'cycle_summary', (SELECT count(DISTINCT cycle_no) FROM fact)"
)
_DISPLAY = "strftime(coalesce(end_time, start_time) + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S')"
_NEWEST_COMPLETE = (
    "(SELECT * FROM etl_runs WHERE status = 'SUCCESS' AND phase = 'COMPLETE' "
                       "ORDER BY id DESC LIMIT 1)"
)
_METRIC_ROWS = (
    " UNION ALL ".join(
        f"SELECT {i} AS pos, '{label}' AS Metric, coalesce({col}, 0) AS Value FROM k"
        for i, (label, col) in enumerate((
            ("L0 Completed Count", "l0_success_count"), ("L0 Failed Count", "l0_failed_count"),
            ("RC ID Count", "rc_count"), ("Session Count", "session_count"),
            ("Observation Count", "observation_count"), ("DataTake Count", "datatake_count"))))
)
_KPIS = summary_kpis_sql()
_EXAMPLE_KPIS = filtered_kpis_sql(EXAMPLE_FILTER_SQL)
_DASHBOARD = (
    _EXAMPLE_KPIS.replace(
        "SELECT (SELECT count(*) FROM units) AS observation_count",
        "SELECT (SELECT count(*) FROM filtered) AS total_rows, "
        "greatest(1, CAST(ceil((SELECT count(*) FROM filtered) / 50.0) AS BIGINT)) AS total_pages, "
        "(SELECT count(*) FROM units) AS observation_count", 1).replace(
        " AS dpgs_failed_count",
        " AS dpgs_failed_count, (SELECT count(DISTINCT observation_id) FROM filtered "
        "WHERE wkt_polygon IS NOT NULL) AS footprint_count", 1)
)

# One statement per job, named for what it computes.
BUILD_FACT_SQL = FACT_SQL
CLEAN_OBSERVATIONS_SQL = CLEAN_OBSERVATIONS_BODY_SQL
ATTACH_SCENES_SQL = (
    f"SELECT c.*, s.track, s.frame, s.cycle_number, s.Master_wid, s.id AS scene_id "
                         f"FROM ({CLEAN_OBSERVATIONS_BODY_SQL}) c LEFT JOIN scene s ON s.observation_id = c.observation_id"
)
UNPIVOT_PRODUCTS_SQL = unpivot_products_sql()
AUDIT_ROWS_SQL = fact_filtered("product_name IS NULL")
ATTACH_SESSIONS_SQL = _SESSIONS_FACT
CLEAN_ID_SQL = "SELECT id, refobs_id, replace(refobs_id, 'oid_', '') AS observation_id FROM cop_observation"
OBS_KEY_SQL = (
    f"SELECT c.observation_id, s.frame, s.track, c.observation_id || '_' || "
                   "coalesce(CAST(s.frame AS VARCHAR), '') || '_' || coalesce(CAST(s.track AS VARCHAR), '') AS obs_key "
                   f"FROM ({_KEPT}) c LEFT JOIN scene s ON s.observation_id = c.observation_id"
)
FOOTPRINT_WKT_SQL = f"SELECT id, {WKT_SQL} AS wkt_polygon FROM scene"
SINCE_WATERMARK_SQL = (
    f"SELECT id, refobs_id, cmd_ssar_start_datetime FROM cop_observation "
                           f"WHERE cmd_ssar_start_datetime >= {_FLOOR}"
)
DROPPED_SOURCE_ROWS_SQL = (
    "SELECT 'cop_observation' AS source, id AS row_id, replace(refobs_id, 'oid_', '') AS observation_id, "
            "CASE WHEN cmd_ssar_start_datetime IS NULL THEN 'null_start' ELSE 'before_floor' END AS reason "
            f"FROM cop_observation WHERE cmd_ssar_start_datetime IS NULL OR cmd_ssar_start_datetime < {_FLOOR} "
            "UNION ALL SELECT 'scene', id, observation_id, 'no_observation' FROM scene WHERE observation_id NOT IN "
            f"(SELECT observation_id FROM ({_KEPT}))"
)
READ_SOURCE_SQL = "SELECT * FROM cop_observation"
CONFORM_TYPES_SQL = f"SELECT {_CONFORM_COLS} FROM cop_observation"
NULL_ZERO_DATES_SQL = (
    "SELECT id, " + _ZERO.format(c="ref_start_datetime") + " AS ref_start_datetime, "
                           + _ZERO.format(c="ref_end_datetime") + " AS ref_end_datetime FROM cop_observation"
)
WRITE_STAGING_SQL = "SELECT 'scene_mariadb' AS table_name, count(*) AS row_count FROM scene"
STAGE_SOURCES_SQL = (
    f"WITH t AS (SELECT s.source, x.table_name, x.n FROM (VALUES ('mysql'), ('mariadb')) s(source) "
            f"CROSS JOIN {_STAGED} x) SELECT source, table_name, n AS row_count FROM t UNION ALL "
            "SELECT source, NULL, CAST(sum(n) AS BIGINT) FROM t GROUP BY source UNION ALL "
            "SELECT NULL, NULL, CAST(sum(n) AS BIGINT) FROM t"
)
WRITE_FACT_SQL = (
    with_fact("SELECT *, CAST(year(cmd_ssar_start_datetime) AS INTEGER) AS start_year, "
                                "CAST(cmd_ssar_start_datetime AS DATE) AS start_date FROM fact")
)
PUBLISH_SNAPSHOT_SQL = (
    with_fact(
            "SELECT 'analytic_table' AS table_name, (SELECT count(*) FROM fact) AS row_count, '000001' AS version "
            f"UNION ALL SELECT 'rc_cache', {_ROLLUP_ROWS}, '000001' UNION ALL "
            f"SELECT n, c, '000001' FROM (SELECT {_SUMMARY_ROWS})")
)
REFRESH_SUMMARIES_SQL = (
    with_fact(f"SELECT n AS summary_name, CAST(c AS BIGINT) AS row_count, TRUE AS refreshed "
                                       f"FROM (SELECT {_SUMMARY_ROWS})")
)
READ_WATERMARK_SQL = (
    f"SELECT coalesce((SELECT last_processed_time FROM {_NEWEST_COMPLETE}) "
                           f"- INTERVAL 5 MINUTE, {_FLOOR}) AS watermark"
)
NEXT_WATERMARK_SQL = with_fact("SELECT max(cmd_ssar_start_datetime) AS next_watermark FROM fact")
REFRESH_FULL_SQL = FACT_SQL
REFRESH_INCREMENTAL_SQL = FACT_SQL
REFRESH_RESTART_AFTER_STOP_SQL = FACT_SQL
ARCHIVE_OLD_YEARS_SQL = with_fact("SELECT *, if(year(cmd_ssar_start_datetime) < 2026, 'archive', 'live') AS location FROM fact")
LATEST_RUN_SQL = "SELECT * FROM etl_runs ORDER BY id DESC LIMIT 1"
ETL_STATUS_SQL = (
    f"SELECT status, phase, {_DISPLAY} AS time, rows_processed, error_message AS error "
                      "FROM etl_runs ORDER BY id DESC LIMIT 1"
)
DISPLAY_TIME_SQL = f"SELECT id, {_DISPLAY} AS time FROM etl_runs"
STALE_OBSERVATIONS_SQL = (
    f"SELECT o.id, o.refobs_id, o.cmd_ssar_start_datetime, o.modified_date FROM cop_observation o, "
            f"{_NEWEST_COMPLETE} r WHERE o.modified_date > r.end_time AND o.cmd_ssar_start_datetime < "
            f"coalesce(r.last_processed_time - INTERVAL 5 MINUTE, {_FLOOR})"
)
FILTER_CMD_START_SQL = fact_filtered("cmd_ssar_start_datetime >= TIMESTAMP '2026-06-01 00:00:00'")
FILTER_CMD_END_SQL = fact_filtered("cmd_ssar_end_datetime <= TIMESTAMP '2026-03-31 23:59:00'")
FILTER_OBSERVATION_ID_SQL = fact_filtered("observation_id LIKE '00000011%'")
FILTER_SESSION_ID_SQL = f"SELECT * FROM ({_SESSIONS_FACT}) WHERE sess_id LIKE 'ssid_0000001%'"
FILTER_RC_ID_SQL = fact_filtered("ssar_config_id = 'RC1000'")
FILTER_L0_STATUS_SQL = fact_filtered("lower(l0_status) = 'completed'")
FILTER_CYCLE_SQL = fact_filtered("cycle_no = 16")
FILTER_MASTER_WORK_ORDER_SQL = fact_filtered("masterwork_order_id LIKE 'MW00000012%'")
APPLY_FILTERS_SQL = fact_filtered(EXAMPLE_FILTER_SQL + " AND ssar_config_id = 'RC1000'")
SEARCH_COLUMNS_SQL = with_fact(f"SELECT {SEARCH_LAYOUT_SQL} FROM fact")
PAGINATE_SQL = with_fact(f"SELECT {_FACT_COLS} FROM fact ORDER BY {SEARCH_ORDER_SQL} LIMIT 50 OFFSET 100")
PAGE_INFO_SQL = (
    with_fact(f"SELECT count(*) AS total_rows, greatest(1, CAST(ceil(count(*) / 50.0) AS BIGINT)) "
                               f"AS total_pages FROM fact WHERE {EXAMPLE_FILTER_SQL}")
)
SEARCH_OBSERVATIONS_SQL = (
    with_fact(f"SELECT {SEARCH_LAYOUT_SQL} FROM fact WHERE {EXAMPLE_FILTER_SQL} "
                                         f"ORDER BY {SEARCH_ORDER_SQL} LIMIT 50 OFFSET 50")
)
UNIT_STATUS_SQL = (
    with_fact(f"SELECT *, {SUCCESS_SQL} AS dpgs_success FROM ("
                                 + UNITS_SQL.format(keys="", src="fact") + ")")
)
SUMMARY_KPIS_SQL = _KPIS
SUMMARY_KPIS_FILTERED_SQL = _EXAMPLE_KPIS
DASHBOARD_ANALYTICS_SQL = _EXAMPLE_KPIS
EXPORT_SUMMARY_CSV_SQL = (
    _KPIS.replace("WITH fact AS (", "WITH k AS (SELECT * FROM (WITH fact AS (", 1)
        + f")) SELECT Metric, Value FROM ({_METRIC_ROWS}) ORDER BY pos"
)
KPI_TREND_TILL_NOW_SQL = kpi_trend_sql("till_now")
KPI_TREND_DAILY_SQL = kpi_trend_sql("daily")
KPI_TREND_WEEKLY_SQL = kpi_trend_sql("weekly")
KPI_TREND_MONTHLY_SQL = kpi_trend_sql("monthly")
KPI_TREND_YEARLY_SQL = kpi_trend_sql("yearly")
ANALYTICS_CHART_SQL = kpi_trend_sql("till_now")
KPI_TREND_FILTERED_SQL = kpi_trend_sql("monthly", EXAMPLE_FILTER_SQL)
DASHBOARD_VIEW_SQL = _DASHBOARD
CONFIG_ROLLUP_SQL = config_rollup_sql()
PERIOD_COUNTS_SQL = period_counts_sql("weekly")
PERIOD_COUNTS_DIRECT_SQL = period_counts_sql("monthly")
RC_STATS_SQL = period_counts_sql("monthly")
SNAPSHOT_SUMMARY_SQL = snapshot_summary_sql()
PRODUCT_STATUS_BREAKDOWN_SQL = with_fact(PRODUCT_STATUS_SQL)
CYCLE_SUMMARY_SQL = with_fact(CYCLE_SUMMARY_BODY_SQL)
LOAD_PROFILE_SQL = (
    with_fact(
            "SELECT product_name, FALSE AS is_total, count(*) AS rows, min(cmd_ssar_start_datetime) AS min_start, "
            "max(cmd_ssar_start_datetime) AS max_start FROM fact GROUP BY product_name UNION ALL "
            "SELECT NULL, TRUE, count(*), min(cmd_ssar_start_datetime), max(cmd_ssar_start_datetime) FROM fact")
)
PERIOD_LABEL_SQL = (
    "SELECT id, " + ", ".join(f"{label_sql(p)} AS {p}" for p in
                                                 ("daily", "weekly", "monthly", "yearly"))
        + ", 'All Time' AS till_now FROM cop_observation"
)
FOOTPRINTS_SQL = footprints_sql(EXAMPLE_FILTER_SQL)
FOOTPRINT_VERTICES_SQL = footprint_vertices_sql()
UNWRAP_LONGITUDES_SQL = unwrap_longitudes_sql()
SCREEN_SQL_SQL = screen_sql_sql()
STREAM_FACT_UPSERT_SQL = FACT_SQL
STREAM_STATUS_BREAKDOWN_SQL = with_fact(PRODUCT_STATUS_SQL)
STREAM_SQL_SCREENING_SQL = screen_sql_sql()
EXAMPLE_DISTINCT_OBSERVATIONS_SQL = with_fact("SELECT count(DISTINCT observation_id) AS total FROM fact")
EXAMPLE_RIFG_L0_COMPLETED_SQL = (
    with_fact(
            "SELECT observation_id, product_name, l0_status, cmd_ssar_start_datetime FROM fact "
            f"WHERE product_name = 'RIFG' AND lower(l0_status) = 'completed' ORDER BY {SEARCH_ORDER_SQL} LIMIT 100")
)
EXAMPLE_MONTHLY_ROWS_SQL = period_counts_sql("monthly", "month")
EXAMPLE_PRODUCT_NAMES_SQL = (
    with_fact("SELECT DISTINCT product_name FROM fact "
                                           "ORDER BY product_name ASC NULLS LAST LIMIT 100")
)


CONFIG_COMPLETION_RATE_SQL = with_fact("""
SELECT period_label, rc_id, count(*) AS units, count(*) FILTER (rslc = 'completed' AND gslc = 'completed' AND gcov = 'completed') AS completed_units,
       completed_units / units AS completion_rate
FROM (SELECT strftime(cmd_ssar_start_datetime, '%Y-%m') AS period_label, ssar_config_id AS rc_id, observation_id, track, frame,
             max(lower(product_status)) FILTER (product_name = 'RSLC') AS rslc, max(lower(product_status)) FILTER (product_name = 'GSLC') AS gslc,
             max(lower(product_status)) FILTER (product_name = 'GCOV') AS gcov FROM fact GROUP BY ALL)
GROUP BY period_label, rc_id""")

PRODUCT_BACKLOG_AGE_SQL = with_fact(f"""
SELECT product_name, product_status, count(*) AS count, count(DISTINCT observation_id) AS unique_observations,
       min(cmd_ssar_start_datetime) AS oldest_start, epoch_us({AS_OF_SQL} - oldest_start) // 86400000000 AS oldest_age_days
FROM fact WHERE cmd_ssar_start_datetime < {AS_OF_SQL} - INTERVAL 270 DAY AND lower(product_status) IS DISTINCT FROM 'completed'
GROUP BY product_name, product_status""")

PRODUCT_FAILURE_CAUSES_SQL = """
SELECT product_name, regexp_replace(message, '[0-9]+', '#', 'g') AS cause, count(*) AS failures, count(DISTINCT observation_id) AS unique_observations,
       min(parsed_at) AS first_parsed, max(parsed_at) AS last_parsed FROM (""" + " UNION ALL ".join(
    f"SELECT '{p}' AS product_name, produce{p}_error_msg AS message, observation_id, parsed_at FROM scene WHERE lower(produce{p}_Gen_status) = 'failed'"
    for p in PRODUCTS) + ") GROUP BY ALL"

# Every cycle between a frame's first and last one that has no scene, gathered into runs.
COVERAGE_GAPS_SQL = """
WITH missing AS (
    SELECT track, frame, unnest(range(min(cycle_number), max(cycle_number))) AS c FROM scene WHERE track IS NOT NULL AND frame IS NOT NULL GROUP BY track, frame
    EXCEPT SELECT track, frame, cycle_number FROM scene)
SELECT track, frame, min(c) AS first_missing_cycle, max(c) AS last_missing_cycle, count(*) AS missing_cycles
FROM (SELECT *, c - row_number() OVER (PARTITION BY track, frame ORDER BY c) AS run FROM missing) GROUP BY track, frame, run"""

PROCESSING_TURNAROUND_SQL = """
SELECT strftime(scene_end_time, '%Y-%m') AS period_label, count(*) AS scenes, count(hours) AS timed_scenes,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.95) AS p95_hours
FROM (SELECT scene_end_time, (epoch_us(CASE WHEN regexp_full_match(gen_time, '[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}')
                                            THEN TRY_CAST(gen_time AS TIMESTAMP) END) - epoch_us(scene_end_time)) / 3.6e9 AS hours FROM scene)
GROUP BY 1"""

SCENE_SHORTFALL_SQL = """
SELECT o.id, o.refobs_id, o.cmd_ssar_start_datetime, num_scenes AS planned_scenes, coalesce(n, 0) AS received_scenes, num_scenes - coalesce(n, 0) AS missing_scenes
FROM cop_observation o LEFT JOIN (
    SELECT observation_id, count(*) AS n FROM (SELECT DISTINCT observation_id, track, frame FROM scene WHERE track + frame IS NOT NULL) GROUP BY 1
) s ON s.observation_id = replace(o.refobs_id, 'oid_', '') WHERE num_scenes <> coalesce(n, 0)"""

SESSION_PROGRESS_SQL = with_fact(f"""
SELECT sess_id, count(*) FILTER (l.observation_id IS NOT NULL) AS linked_observations, count(k.observation_id) AS known_observations,
       count(*) FILTER (l0) AS l0_completed, coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(completed), 0)::BIGINT AS completed_units
FROM (SELECT DISTINCT sess_id, replace(refobs_id, 'oid_', '') AS observation_id FROM session_observation WHERE sess_id IS NOT NULL) l
LEFT JOIN (SELECT observation_id, bool_or(lower(l0_status) = 'completed') AS l0 FROM fact GROUP BY 1) k USING (observation_id)
LEFT JOIN (SELECT observation_id, count(*) AS units, count(*) FILTER ({SUCCESS_SQL}) AS completed FROM ({UNITS_SQL.format(keys='', src='fact')}) GROUP BY 1) u USING (observation_id)
GROUP BY sess_id""")

SEARCH_PAGE_INDEX_SQL = with_fact(f"""
SELECT (n - 1) // 50 + 1 AS page, least(50, total - n + 1) AS rows, cmd_ssar_start_datetime, observation_id, product_name, track, frame, obs_key, product_workorder_id
FROM (SELECT *, row_number() OVER (ORDER BY {SEARCH_ORDER_SQL}) AS n, count(*) OVER () AS total FROM fact) WHERE n % 50 = 1""")

FIND_BY_ID_SQL = with_fact(" UNION ALL ".join(
    f"SELECT '{c}' AS lookup_column, {c} AS lookup_id, * FROM fact WHERE {c} = (SELECT min({c}) FROM fact)" for c in ID_COLUMNS))

# Every pair of observations whose commanded times overlap, once.
COMMAND_CONFLICTS_SQL = """
WITH o AS (SELECT id, refobs_id, cmd_ssar_start_datetime, cmd_ssar_end_datetime, (cmd_ssar_start_datetime, id) AS place
           FROM cop_observation WHERE cmd_ssar_end_datetime > cmd_ssar_start_datetime)
SELECT o.id, o.refobs_id, o.cmd_ssar_start_datetime, o.cmd_ssar_end_datetime, count(*) AS conflicts, max(e.cmd_ssar_end_datetime) AS busy_until,
       first(e.id ORDER BY e.cmd_ssar_end_datetime DESC, e.id) AS blocked_by
FROM o JOIN o e ON e.place < o.place AND e.cmd_ssar_end_datetime > o.cmd_ssar_start_datetime GROUP BY ALL"""

LOAD_DELAYS_SQL = """
WITH change AS (SELECT 'cop_observation' AS source, id, modified_date AS t FROM cop_observation UNION ALL SELECT 'scene', id, parsed_at FROM scene),
     first_load AS (SELECT t, min(r.id) AS run_id FROM (SELECT DISTINCT t FROM change) LEFT JOIN etl_runs r
                    ON r.status = 'SUCCESS' AND r.phase = 'COMPLETE' AND r.start_time > t GROUP BY t)
SELECT source, c.id AS row_id, t AS changed_at, run_id, end_time AS loaded_at, (epoch_us(end_time) - epoch_us(t)) / 3.6e9 AS wait_hours
FROM change c JOIN first_load USING (t) LEFT JOIN etl_runs r ON r.id = run_id"""


def reference_queries() -> dict[str, str]:
    """Reference SQL per job name, with the jobs' default parameters."""
    return {
        "build_fact": BUILD_FACT_SQL,
        "clean_observations": CLEAN_OBSERVATIONS_SQL,
        "attach_scenes": ATTACH_SCENES_SQL,
        "unpivot_products": UNPIVOT_PRODUCTS_SQL,
        "audit_rows": AUDIT_ROWS_SQL,
        "attach_sessions": ATTACH_SESSIONS_SQL,
        "clean_id": CLEAN_ID_SQL,
        "obs_key": OBS_KEY_SQL,
        "footprint_wkt": FOOTPRINT_WKT_SQL,
        "since_watermark": SINCE_WATERMARK_SQL,
        "dropped_source_rows": DROPPED_SOURCE_ROWS_SQL,
        "read_source": READ_SOURCE_SQL,
        "conform_types": CONFORM_TYPES_SQL,
        "null_zero_dates": NULL_ZERO_DATES_SQL,
        "write_staging": WRITE_STAGING_SQL,
        "stage_sources": STAGE_SOURCES_SQL,
        "write_fact": WRITE_FACT_SQL,
        "publish_snapshot": PUBLISH_SNAPSHOT_SQL,
        "refresh_summaries": REFRESH_SUMMARIES_SQL,
        "read_watermark": READ_WATERMARK_SQL,
        "next_watermark": NEXT_WATERMARK_SQL,
        "refresh_full": REFRESH_FULL_SQL,
        "refresh_incremental": REFRESH_INCREMENTAL_SQL,
        "archive_old_years": ARCHIVE_OLD_YEARS_SQL,
        "find_by_id": FIND_BY_ID_SQL,
        "search_page_index": SEARCH_PAGE_INDEX_SQL,
        "scene_shortfall": SCENE_SHORTFALL_SQL,
        "session_progress": SESSION_PROGRESS_SQL,
        "command_conflicts": COMMAND_CONFLICTS_SQL,
        "load_delays": LOAD_DELAYS_SQL,
        "refresh_restart_after_stop": REFRESH_RESTART_AFTER_STOP_SQL,
        "latest_run": LATEST_RUN_SQL,
        "etl_status": ETL_STATUS_SQL,
        "display_time": DISPLAY_TIME_SQL,
        "stale_observations": STALE_OBSERVATIONS_SQL,
        "filter_cmd_start": FILTER_CMD_START_SQL,
        "filter_cmd_end": FILTER_CMD_END_SQL,
        "filter_observation_id": FILTER_OBSERVATION_ID_SQL,
        "filter_session_id": FILTER_SESSION_ID_SQL,
        "filter_rc_id": FILTER_RC_ID_SQL,
        "filter_l0_status": FILTER_L0_STATUS_SQL,
        "filter_cycle": FILTER_CYCLE_SQL,
        "filter_master_work_order": FILTER_MASTER_WORK_ORDER_SQL,
        "apply_filters": APPLY_FILTERS_SQL,
        "search_columns": SEARCH_COLUMNS_SQL,
        "paginate": PAGINATE_SQL,
        "page_info": PAGE_INFO_SQL,
        "search_observations": SEARCH_OBSERVATIONS_SQL,
        "unit_status": UNIT_STATUS_SQL,
        "summary_kpis": SUMMARY_KPIS_SQL,
        "summary_kpis_filtered": SUMMARY_KPIS_FILTERED_SQL,
        "dashboard_analytics": DASHBOARD_ANALYTICS_SQL,
        "export_summary_csv": EXPORT_SUMMARY_CSV_SQL,
        "kpi_trend_till_now": KPI_TREND_TILL_NOW_SQL,
        "kpi_trend_daily": KPI_TREND_DAILY_SQL,
        "kpi_trend_weekly": KPI_TREND_WEEKLY_SQL,
        "kpi_trend_monthly": KPI_TREND_MONTHLY_SQL,
        "kpi_trend_yearly": KPI_TREND_YEARLY_SQL,
        "analytics_chart": ANALYTICS_CHART_SQL,
        "kpi_trend_filtered": KPI_TREND_FILTERED_SQL,
        "dashboard_view": DASHBOARD_VIEW_SQL,
        "config_rollup": CONFIG_ROLLUP_SQL,
        "period_counts": PERIOD_COUNTS_SQL,
        "period_counts_direct": PERIOD_COUNTS_DIRECT_SQL,
        "rc_stats": RC_STATS_SQL,
        "snapshot_summary": SNAPSHOT_SUMMARY_SQL,
        "product_status_breakdown": PRODUCT_STATUS_BREAKDOWN_SQL,
        "cycle_summary": CYCLE_SUMMARY_SQL,
        "load_profile": LOAD_PROFILE_SQL,
        "period_label": PERIOD_LABEL_SQL,
        "config_completion_rate": CONFIG_COMPLETION_RATE_SQL,
        "product_backlog_age": PRODUCT_BACKLOG_AGE_SQL,
        "product_failure_causes": PRODUCT_FAILURE_CAUSES_SQL,
        "coverage_gaps": COVERAGE_GAPS_SQL,
        "processing_turnaround": PROCESSING_TURNAROUND_SQL,
        "footprints": FOOTPRINTS_SQL,
        "footprint_vertices": FOOTPRINT_VERTICES_SQL,
        "unwrap_longitudes": UNWRAP_LONGITUDES_SQL,
        "screen_sql": SCREEN_SQL_SQL,
        "stream_fact_upsert": STREAM_FACT_UPSERT_SQL,
        "stream_status_breakdown": STREAM_STATUS_BREAKDOWN_SQL,
        "stream_sql_screening": STREAM_SQL_SCREENING_SQL,
        "example_distinct_observations": EXAMPLE_DISTINCT_OBSERVATIONS_SQL,
        "example_rifg_l0_completed": EXAMPLE_RIFG_L0_COMPLETED_SQL,
        "example_monthly_rows": EXAMPLE_MONTHLY_ROWS_SQL,
        "example_product_names": EXAMPLE_PRODUCT_NAMES_SQL,
    }
