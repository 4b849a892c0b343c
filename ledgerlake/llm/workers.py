"""Spark's Python workers: makes this library importable there, and gives back what earlier tasks left in them."""

from __future__ import annotations

import ctypes
import os
import shutil
import tempfile

import pyarrow as pa
from pyspark.sql import SparkSession

import ledgerlake
from ledgerlake.llm import tokenizing


def ship_library(spark: SparkSession) -> None:
    """Send the package to the executors once per application, as ``--py-files`` would.

    The archive is written to the driver's own temporary folder; Spark serves it from there.
    """
    context = spark.sparkContext
    if any("ledgerlake-package" in path for path in context._python_includes or []):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(ledgerlake.__file__)))
    target = os.path.join(tempfile.mkdtemp(prefix="ledgerlake-"), "ledgerlake-package")
    context.addPyFile(shutil.make_archive(target, "zip", root, "ledgerlake"))


def free_memory() -> None:
    """Return unused memory of this worker to the system before a step that needs much of it.

    Workers outlive their tasks, and so do tokenizers, known words and freed but unreturned buffers.
    """
    tokenizing.forget()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)
