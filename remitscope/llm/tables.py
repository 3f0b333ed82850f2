"""Intermediate tables and row selection shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import remitscope
from remitscope.storage import stored

__all__ = ["bucket_count", "on_workers", "stored", "unit_hash", "without_ids"]

# the archive shipped in each application; gone when this process ends
_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def on_workers(rows: DataFrame) -> DataFrame:
    """``rows``, after this package was shipped to the executors, which need not have it installed.

    It goes once per application as an archive, not with each task, so that what Python
    workers keep in its modules lasts from task to task.
    """
    context, package = rows.sparkSession.sparkContext, Path(remitscope.__file__).parent
    if context.applicationId not in _shipped and package.is_dir():
        folder = _shipped[context.applicationId] = tempfile.TemporaryDirectory(prefix="package-")
        context.addPyFile(shutil.make_archive(f"{folder.name}/{package.name}", "zip", package.parent, package.name))
    return rows


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is not in ``dropped``; rows with a null id stay."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def bucket_count(rows: int, per_bucket: int = 50_000) -> int:
    """How many buckets keep about ``per_bucket`` rows in each."""
    return max(1, -(-rows // per_bucket))


def unit_hash(*cols, seed: int):
    """A repeatable number in [0, 1) for each row, from a hash of ``cols`` and ``seed``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))
