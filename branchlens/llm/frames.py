"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` minus the columns called ``names``, in any letter case, so that an
    operator can add its own columns under these names."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def parts_by_hash(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of each ascending hash, by its highest bits, and where a new part begins."""
    part = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    return part, np.flatnonzero(np.diff(part, prepend=-1))
