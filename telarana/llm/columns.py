"""Carry a table's columns through an operator without clashes with the operator's own columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hidden(docs: DataFrame, *replaced: str) -> tuple[list[Column], list[Column]]:
    """Columns that give the columns of ``docs`` neutral names, and columns that undo it.

    Those named in ``replaced`` are left out, because the operator returns its own.
    """
    kept = [name for name in docs.columns if name not in replaced]
    return [docs[f"`{name}`"].alias(f"carried_{i}") for i, name in enumerate(kept)], [F.col(f"carried_{i}").alias(name) for i, name in enumerate(kept)]
