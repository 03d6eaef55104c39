"""Tokenizer file loading. Files are read once on the driver and sent to the tasks, so executors need no local copy."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from offerlake.files import HadoopFileSystem

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file from a local path or Hadoop URI, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    return HadoopFileSystem(spark).read_bytes(
        path if "://" in path else f"file://{os.path.abspath(path)}", MAX_FILE_BYTES
    )
