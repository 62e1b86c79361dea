"""radarwatch: Spark jobs that monitor radar-satellite observations and their data products.

The library stages source tables, builds one fact table with a row per (scene, product),
publishes it with its rollups as versioned snapshots, and answers the dashboard's
search, KPI, trend, map and ad-hoc questions as DataFrame functions.
"""

from radarwatch.schema import DEFAULT_SINCE, FACT_COLUMNS, PRODUCTS

__all__ = ["DEFAULT_SINCE", "FACT_COLUMNS", "PRODUCTS"]
