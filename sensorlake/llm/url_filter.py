"""Allow or block pages by URL, using only built-in functions and no shuffle.

Explicit rules take precedence. All other URLs are classified by a logistic regression on hashed
character n-grams of the host and path, trained with MLlib on a small labelled table.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    get,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
    xxhash64,
)

from sensorlake.llm.corpus import sample_training_rows

ALLOW, BLOCK = "allow", "block"

_NGRAM_LENGTHS = (3, 4, 5)
_HOST_PATH_REGEX = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, scoped to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression parameters: one weight per n-gram hash bucket, plus the intercept."""

    weights: tuple[float, ...]
    intercept: float

    def block_score(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked."""

        def compute_margin(weights: Column) -> Column:
            # For longs, hash() matches the hash HashingTF used to assign buckets in training.
            return aggregate(
                grams(host, path),
                lit(self.intercept),
                lambda acc, ngram: acc
                + weights[pmod(F.hash(ngram), len(self.weights))],
            )

        # A single-element array avoids reparsing the weights for every n-gram on a local relation.
        margins = transform(
            _array_literal([self.weights], "array<array<double>>"), compute_margin
        )
        return 1 / (1 + exp(-margins[0]))


def fit(
    labelled_df: DataFrame,
    max_urls: int = 200_000,
    n_buckets: int = 1 << 15,
    penalty: float = 0.001,
) -> UrlModel:
    """Train on the ``url`` and ``blocked`` columns, sampling at most ``max_urls`` rows by hash.

    Unlabelled rows are ignored. If no rows are labelled, the model allows every URL.
    """
    valid_df = labelled_df.select("url", "blocked").filter(col("blocked").isNotNull())
    train_df = sample_training_rows(valid_df, max_urls).select(
        grams(*extract_host_and_path("url")).alias("grams"),
        col("blocked").cast("double").alias("label"),
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=n_buckets
    )
    train_df = hashing_tf.transform(train_df).drop("grams").persist()
    try:
        if not train_df.count():
            return UrlModel((0.0,), float("-inf"))
        model = LogisticRegression(
            regParam=penalty, standardization=False, tol=1e-4
        ).fit(train_df)
    finally:
        train_df.unpersist()
    return UrlModel(tuple(model.coefficients.toArray().tolist()), model.intercept)


def with_verdicts(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each row's ``url``.

    The matching rule with the longest combined host and path is applied and recorded in ``rule``.
    Ties prefer the longer host, then block over allow. If no rule matches, ``rule`` is null and
    the page is blocked when its score is at least ``threshold``. A URL that is null or lacks
    ``://`` gets an empty host and path and is classified by the model. Rules are embedded in the
    query plan, so they should be a small, manually maintained list.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    ranked_rules = sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
    )[::-1]
    rules_schema = "array<struct<verdict: string, host: string, path: string>>"
    host, path = col("host"), col("path")

    def matches_url(rule: Column) -> Column:
        host_matches = concat(lit("."), host).endswith(
            concat(lit("."), _ascii_lower(rule.host))
        )
        return host_matches & path.startswith(rule.path)

    best_rule = get(
        F.filter(
            _array_literal([rule._asdict() for rule in ranked_rules], rules_schema),
            matches_url,
        ),
        0,
    )
    model_verdict = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns(dict(zip(("host", "path"), extract_host_and_path("url"))))
        .withColumns({"rule": best_rule, "block_score": model.block_score(host, path)})
        .withColumn("verdict", coalesce("rule.verdict", model_verdict))
        .withColumn("rule", concat("rule.host", "rule.path"))
    )


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://`` and the path without its query."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_PATH_REGEX, n) for n in (1, 2)
    )
    return _ascii_lower(host), path


def grams(host: Column, path: Column) -> Column:
    """Return a URL's distinct n-gram hashes, with separate namespaces for host and path."""

    def hash_ngrams(part: Column, name: str, length: int) -> Column:
        padded = concat(lit("^"), part, lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return transform(ngrams, lambda ngram: xxhash64(lit(name), ngram))

    parts = {"host": host, "path": path}
    hashes = (
        hash_ngrams(part, name, n)
        for name, part in parts.items()
        for n in _NGRAM_LENGTHS
    )
    return array_distinct(concat(*hashes))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _array_literal(value: Sequence, data_type: str) -> Column:
    """Encode a list as one JSON literal, much faster to build and plan than one per element."""
    return from_json(lit(json.dumps(value)), data_type)
