"""Deterministic holdout split that excludes 20% of documents from supervised training, for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, zeroifnull

N_FOLDS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the id, cast to string, is divisible by `N_FOLDS`. Null ids are also held out."""
    return zeroifnull(crc32(col(id_col).cast("string")) % N_FOLDS) == 0


def training_rows(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    return df.filter(~is_held_out(id_col))
