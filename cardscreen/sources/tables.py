"""Scans of the screening tables.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a folder of files). Every reader passes an explicit schema, so no
inference pass runs and card, cvv, zip and phone stay text. Column pruning and
filters reach the Parquet scan because every job is a declarative plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardscreen.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """The tables of one data folder, read lazily by name.

    >>> t = Tables(spark, "/data/screening")
    >>> t.messages.count()
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
