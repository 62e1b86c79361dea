"""Fixed names, types and defaults shared by every job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import types as T

# Product codes of the processing chain, in the order the fact table lists them.
PRODUCTS: tuple[str, ...] = ("RIFG", "RUNW", "GCOV", "GSLC", "RSLC", "GOFF", "GUNW", "ROFF")

# Products that must all be completed for a scene unit to count as a processing success.
REQUIRED_PRODUCTS: tuple[str, ...] = ("RSLC", "GSLC", "GCOV")

# Load floor: 2000-01-01 minus the five-minute allowance for late rows.
DEFAULT_SINCE = datetime(1999, 12, 31, 23, 55, 0)

# Allowance subtracted from the last high-water mark before an incremental load.
LATE_ROW_MINUTES = 5

# Offset applied to run-log times for display (UTC+05:30).
DISPLAY_OFFSET_MINUTES = 330

PAGE_SIZE = 50

# A unit is one scene tile of an observation; audit rows form units of their own.
UNIT_KEYS: tuple[str, ...] = ("observation_id", "track", "frame")

FACT_SCHEMA = T.StructType(
    [
        T.StructField("observation_id", T.StringType()),
        T.StructField("obs_key", T.StringType()),
        T.StructField("sess_id", T.StringType()),
        T.StructField("cmd_ssar_start_datetime", T.TimestampNTZType()),
        T.StructField("cmd_ssar_end_datetime", T.TimestampNTZType()),
        T.StructField("ssar_config_id", T.StringType()),
        T.StructField("datatake_id", T.StringType()),
        T.StructField("l0_status", T.StringType()),
        T.StructField("dump_orbit", T.IntegerType()),
        T.StructField("track", T.IntegerType()),
        T.StructField("frame", T.IntegerType()),
        T.StructField("masterwork_order_id", T.StringType()),
        T.StructField("cycle_no", T.IntegerType()),
        T.StructField("scene_no", T.StringType()),
        T.StructField("crid_id", T.StringType()),
        T.StructField("wkt_polygon", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_workorder_id", T.StringType()),
        T.StructField("product_status", T.StringType()),
    ]
)

FACT_COLUMNS: tuple[str, ...] = tuple(f.name for f in FACT_SCHEMA.fields)

# Columns in which fact rows are looked up by an exact id.
ID_COLUMNS: tuple[str, ...] = ("observation_id", "obs_key", "datatake_id", "ssar_config_id", "masterwork_order_id", "product_workorder_id")

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("last_processed_time", T.TimestampNTZType()),
        T.StructField("rows_processed", T.LongType()),
        T.StructField("error_message", T.StringType()),
    ]
)
