"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, most: int, id_col: str = "doc_id") -> DataFrame:
    """About ``most`` rows at the utmost, chosen by a hash of their id, alike on every run."""
    share = most / max(rows.count(), 1)
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1_000_000)) < int(share * 1e6))
