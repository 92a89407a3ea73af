"""Corpus table schemas, and helpers for reading, join keys, fold assignment and sampling."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct, xxhash64

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).

    Only the driver opens the file; tasks receive its contents by broadcast.
    """
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_key() -> Column:
    """Return a compact join key that distinguishes documents even with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_training_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows in hash order, so partitioning doesn't affect the result."""
    return df.orderBy(xxhash64(*df.columns)).limit(max_rows)
