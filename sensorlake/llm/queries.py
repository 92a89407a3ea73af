"""Report queries that apply each operator to a full table in a corpus directory.

Texts and id lists are reported as SHA-256 digests so that runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    substring,
    to_json,
    transform,
)

from sensorlake.llm import (
    bpe,
    chat,
    decontamination,
    embedding_dedup,
    language_id,
    quality,
    secret_scan,
    simhash,
    token_count,
    url_filter,
)
from sensorlake.llm.corpus import in_fold, read_table, tokenizer_file
from sensorlake.llm.secret_examples import generate_training_examples

BPE_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of detected credentials and the candidate count for each document."""
    model = secret_scan.fit(generate_training_examples(spark))
    scanned = secret_scan.with_secrets(read_table(spark, data_dir, "documents"), model)
    has_secret = (size("secrets") > 0).alias("has_secret")
    redacted_digest = sha2("redacted", 256).alias("redacted_sha256")
    return scanned.select(
        "doc_id", has_secret, "n_candidates", "secrets", redacted_digest
    )


def classify_urls(
    pages: DataFrame, labelled_urls: DataFrame, rules: Sequence[url_filter.Rule]
) -> DataFrame:
    """Classify pages as allowed or blocked using rules and a model fitted on the labelled URLs."""
    classified = url_filter.with_verdicts(pages, url_filter.fit(labelled_urls), rules)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def find_simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate component."""
    components = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def run_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and text."""
    vocabulary = bpe.Vocabulary(tokenizer_file(BPE_VOCABULARY, tokenizer_dir))
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    # Strip the JSON brackets as binary, since trimming a string would index every character first.
    ids_json = to_json("token_ids").cast("binary")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(substring(ids_json, 2, length(ids_json) - 2), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, and list the matches and their locations."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    scanned = decontamination.with_leaks(docs, benchmark)
    return scanned.select("doc_id", (size("leaks") > 0).alias("contaminated"), "leaks")


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text read back from the output.

    Hashing requires the whole conversation in a single row; formatting alone does not.
    """
    segments = col("segments")
    conversations = chat.join_parts(chat.format_conversations(turns)).withColumns(
        {
            "formatted": chat.formatted_text(segments),
            "under_loss": chat.loss_text(segments),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return conversations.withColumn(
        "turns", chat.parse_conversation(col("formatted"))
    ).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("under_loss").cast("long").alias("loss_chars"),
        sha2("under_loss", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "n_misplaced",
        "unfinished",
    )


def count_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    vocabulary = tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir)
    token_counts = token_count.with_token_counts(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return token_counts.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def train_language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Fit language prototypes on 75% of the documents, holding out the rest for evaluation."""
    return language_id.fit(docs.filter(~in_fold(2, 4)))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, and flag the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = docs.withColumn("found", train_language_model(docs).predict("text"))
    held_out = in_fold(2, 4).alias("held_out")
    lang = col("found.lang").alias("lang_pred")
    return predictions.select("doc_id", held_out, lang, "found.score")


def score_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = quality.fit(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    score = model.assess("text")["score"]
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def find_embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label, and flag the one to keep per component."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )
