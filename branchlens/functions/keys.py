"""Surrogate keys for the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 (lowercase hex) of the text values joined by '-', NULL hashed as ''."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def field_or_default(struct: Column | str, name: str, default) -> Column:
    """An optional field of a parsed response, or ``default`` when it is absent or NULL."""
    c = F.col(struct) if isinstance(struct, str) else struct
    return F.coalesce(c.getField(name), F.lit(default))
