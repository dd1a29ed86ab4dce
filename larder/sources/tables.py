"""Read the stored tables and raw feed rows from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet`` with its declared schema (no inference pass)."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass
class Tables:
    """The five inventory tables of one folder, read lazily."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
