"""Fitted models kept in the shared folder, keyed by the data they were fit on.

A model fit on a table is stored under a key made of the table's file listing
(paths, sizes, modification times) and the fitting settings, so later jobs reuse it
while the table is unchanged and a changed table gets a new model.  Models are
written aside and moved into place, so readers never see half a model."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from branchlens.session import shared_root
from branchlens.sources import fs


def model_dir(spark: SparkSession, kind: str, table: str, settings: str = "") -> str:
    key = f"{fs.fingerprint(spark, table)}|{settings}"
    return f"{shared_root(spark)}/branchlens/{kind}/{hashlib.sha256(key.encode()).hexdigest()[:24]}"


def staging_dir(path: str) -> str:
    """A fresh folder next to ``path`` to write a model into before moving it."""
    return f"{path}.tmp-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, staged: str, path: str) -> str:
    fs.move(spark, staged, path)
    return path
