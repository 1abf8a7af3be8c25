"""Attribution of reviews to banks.

A review belongs to every distinct cleaned brand listed for its place in the
directory, or to a NULL bank when the place is not listed.  Review-level data is
always aggregated to one row per place (and per reporting dimension) before it
meets the directory, so a place that holds a large share of all reviews adds one
row to the join, not millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from branchlens.functions.text import clean_text
from branchlens.operators.staging import require_columns


def place_banks(branches: DataFrame) -> DataFrame:
    """Distinct (place_id, cleaned bank_name) pairs of the directory."""
    return (require_columns(branches, ["place_id", "bank_name"])
            .select("place_id", clean_text("bank_name").alias("bank_name"))
            .distinct())


def attribute_to_banks(per_place: DataFrame, banks: DataFrame, place_col: str = "banque_id") -> DataFrame:
    """Left join of place-level rows to their banks: one row per (row, bank), or one
    row with a NULL bank when the place has none."""
    return per_place.join(banks.withColumnRenamed("place_id", place_col), place_col, "left")
