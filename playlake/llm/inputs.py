"""Access to corpus tables, stored as `<name>.parquet` in a data directory, and tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from playlake.sources.filesystem import join_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(join_path(data_dir, "documents.parquet"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: `doc_id`, plus `quality` and `toxic` as 0 or 1."""
    return spark.read.parquet(join_path(data_dir, "labels.parquet"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings for vector search: `vec_id` and `embedding`."""
    return spark.read.parquet(join_path(data_dir, "embeddings.parquet"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(tokenizer_dir, filename)
