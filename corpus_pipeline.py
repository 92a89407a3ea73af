"""Prepare a corpus for training: filter by language, deduplicate, decontaminate, redact, tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUT_DIR

Each stage consumes the previous stage's output. All but the last preserve the input schema and
pass extra columns through unchanged. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from sensorlake.llm import bpe, decontamination, secret_scan, simhash
from sensorlake.llm.corpus import read_table, tokenizer_file
from sensorlake.llm.queries import BPE_VOCABULARY, train_language_model
from sensorlake.llm.secret_examples import generate_training_examples
from sensorlake.session import build_session
from sensorlake.sources.storage import discard, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language.

    The model is trained on the documents in ``sf_dir``. The filter ignores a row's own ``lang``.
    """
    model = train_language_model(read_table(spark, sf_dir, "documents"))
    return docs.filter(model.accepts("text"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest ID in each group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the benchmark in ``sf_dir``. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars``. No rows are dropped, and null texts stay null."""
    return secret_scan.redact(
        docs, secret_scan.fit(generate_training_examples(spark)), length="n_chars"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, the decoded ``text`` and ``n_tokens`` for each row.

    A null text produces no tokens and decodes to an empty string.
    """
    vocabulary = bpe.Vocabulary(tokenizer_file(BPE_VOCABULARY))
    decoded = bpe.decode(bpe.encode(docs, vocabulary, staged=False), vocabulary)
    return decoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing to Parquet between stages."""
    (_, first_stage), *remaining_stages = STAGES
    docs = first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    checkpoint = None
    for _, stage in remaining_stages:
        previous_checkpoint = checkpoint
        checkpoint = materialize(docs)
        if previous_checkpoint is not None:
            discard(previous_checkpoint)
        docs = stage(spark, checkpoint, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(
        arguments.out_dir, compression="zstd"
    )
