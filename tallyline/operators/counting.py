"""Row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str = "output_length") -> DataFrame:
    """One row: the number of rows of ``df``, duplicates included, 0 when empty."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))
