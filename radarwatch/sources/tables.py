"""Reading source tables: Parquet folders, or any JDBC database with a parallel, partitioned read."""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Source:
    """One upstream system.

    `root` is a folder holding one `<table>.parquet` per table; `url` a JDBC URL. JDBC reads
    split on `partition_column` (an integer key) into `num_partitions` range queries, so no
    single connection streams a whole large table. Without it, the table's own integer key is
    looked up; a table that has none is read over one connection. `tables` names the tables of
    this system; by default they are discovered.
    """

    name: str
    root: str | None = None
    url: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    partition_column: str | None = None
    num_partitions: int = 64
    fetch_size: int = 10000
    file_format: str = "parquet"
    tables: tuple[str, ...] | None = None


def table_path(root: str, table: str, file_format: str = "parquet") -> str:
    return os.path.join(root, f"{table}.{file_format}")


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Every row and column of `<root>/<table>.parquet`; a missing table raises."""
    return spark.read.parquet(table_path(root, table))


def _jdbc_reader(spark: SparkSession, source: Source):
    reader = spark.read.format("jdbc").option("url", source.url).option("fetchsize", str(source.fetch_size))
    for key, value in source.options.items():
        reader = reader.option(key, value)
    return reader


def read_source(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read all rows of one table of `source` with its stored schema.

    Files: a Parquet (or other format) table below `source.root`. JDBC: the key range is
    read first (one row), then the table is read as `num_partitions` parallel range scans.
    """
    if source.root is not None:
        return spark.read.format(source.file_format).load(table_path(source.root, table, source.file_format))
    if source.url is None:
        raise ValueError(f"source {source.name!r} has neither a folder nor a JDBC url")
    key = source.partition_column or integer_key(spark, source, table)
    if key is None:
        log.warning("%s has no integer key and is read over one connection", table)
        return _jdbc_reader(spark, source).option("dbtable", table).load()
    bounds = (
        _jdbc_reader(spark, source)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
        .load()
        .first()
    )
    reader = _jdbc_reader(spark, source).option("dbtable", table)
    if bounds is not None and bounds["lo"] is not None:
        reader = (
            reader.option("partitionColumn", key)
            .option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(int(bounds["hi"]) + 1))
            .option("numPartitions", str(source.num_partitions))
        )
    return reader.load()


def database_schema(url: str) -> str:
    """The SQL expression for the schema a connection works in."""
    return "current_schema()" if url.startswith("jdbc:postgresql:") else "DATABASE()"


def integer_key(spark: SparkSession, source: Source, table: str) -> str | None:
    """An integer primary-key column of a database table, the first by position; None without one."""
    found = _jdbc_reader(spark, source).option("query", f"""
        SELECT c.column_name AS name, c.ordinal_position AS place FROM information_schema.columns c
        JOIN information_schema.key_column_usage k
          ON k.table_schema = c.table_schema AND k.table_name = c.table_name AND k.column_name = c.column_name
        JOIN information_schema.table_constraints t
          ON t.table_schema = k.table_schema AND t.table_name = k.table_name AND t.constraint_name = k.constraint_name
        WHERE t.constraint_type = 'PRIMARY KEY' AND c.data_type IN ('int', 'integer', 'bigint', 'smallint', 'mediumint')
          AND c.table_name = '{table}' AND c.table_schema = {database_schema(source.url)}""").load()
    first = found.orderBy("place").first()
    return first["name"] if first else None


def list_tables(spark: SparkSession, source: Source) -> list[str]:
    """Table names a source offers: those it states, files in its folder, or its catalog's base tables."""
    if source.tables is not None:
        return list(source.tables)
    if source.root is not None:
        suffix = "." + source.file_format
        jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source.root)
        fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [st.getPath().getName() for st in fs.listStatus(jvm_path)]
        return sorted(n[: -len(suffix)] for n in names if n.endswith(suffix))
    listing = (
        _jdbc_reader(spark, source)
        .option("query", "SELECT table_name FROM information_schema.tables "
                         f"WHERE table_type = 'BASE TABLE' AND table_schema = {database_schema(source.url)}")
        .load()
    )
    return sorted(r[0] for r in listing.collect())
