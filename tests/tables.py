"""Write small source tables that a test builds itself into a folder."""

from __future__ import annotations

import os

from refaudit.sources.schemas import RAW_SCHEMAS


def write_tables(spark, folder: str, tables: dict[str, list[tuple]], parts: int = 1) -> str:
    """Write each table as ``<folder>/<table>.parquet`` with its declared schema."""
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, RAW_SCHEMAS[name])
        df.repartition(parts).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
