"""Locate and load public tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of the file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{(directory or os.environ[TOKENIZER_DIR_ENV_VAR]).rstrip('/')}/{name}"


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a local path on the driver, or a URL through Spark. Executors do not need a local copy."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    return Path(path).read_bytes()


def load_tokenizer(content: bytes) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, leaving parallelism to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
