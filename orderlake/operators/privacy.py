"""Removal of personal columns before order lines are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.schema import PII_FIELDS


def drop_pii(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop the personal columns (password, e-mail, names, street by default); nothing else."""
    return lines.drop(*(PII_FIELDS if columns is None else columns))
