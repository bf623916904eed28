"""Typed readers for the raw tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))

