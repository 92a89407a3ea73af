"""Detect and redact credentials, using a random forest to filter out false positives.

A high-recall regex extracts candidates. The forest scores each one on its length, character class
transitions, dictionary word ratio, document path and surrounding keywords. The model is trained
with MLlib and then compiled to SQL, so a scan uses only built-in functions and needs no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    left,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from sensorlake.llm.corpus import sample_training_rows

MASK = "[REDACTED]"
MIN_SCORE = 0.5

_CONTEXT_CHARACTERS = 40

# Java regexes for each candidate type. Matches never start in the middle of a word.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,10}-----"
    r"(?:[\w+/=\s\\]*+-----END [A-Z ]{1,40}-----|(?:\s++[\w+/=]{40,}+)*+)"
)
_JWT = r"(?<![_-])eyJ[\w-]{8,}+\.[\w-]++\.[\w-]*+"
_URL_PASSWORD = r"(?<=:)(?<=://[\w.%-]{1,64}:)[^\s@/]{4,128}+(?=@)"
_ASSIGNED_VALUE = (
    r"""(?<=[:=] ?["']?)(?<=(?i:password|passwd|pwd|secret|token|key)["']? {0,2}[:=] ?["']?)"""
    r"""[^\s"']{6,}+"""
)
_LONG_TOKEN = (
    r"(?<![_+/-])(?=[\w+/-]{20})(?=[\w+/-]*?(?:\d|[a-z][A-Z]|[A-Z]{16}))[\w+/-]++={0,2}"
)
_CANDIDATE_PATTERNS = (_PRIVATE_KEY, _JWT, _URL_PASSWORD, _ASSIGNED_VALUE, _LONG_TOKEN)
CANDIDATE_REGEX = f"(?<![A-Za-z0-9])(?:{'|'.join(_CANDIDATE_PATTERNS)})"

# Token prefixes used by well-known services.
_KNOWN_PREFIXES = (
    r"-----BEGIN A[KS]IA AIza eyJ gh[opsur]_ github_pat_ glpat- sk[-_] xox[abprs]-"
)

# Common words in identifiers, placeholders and paths.
_DICTIONARY = """
    access account admin api application auth base build change class client code config content
    controller create data default docs dummy env error example factory fake file folder from get
    handler here home http image index insert item java key lib list local main manager model name
    new none null number object page pass password path placeholder private project provider public
    redacted release replace report request required response sample secret server service set
    settings source src string system test text the this token type update user util value version
    with word xxxx your
"""

# Context keywords that indicate a secret, a harmless digest or ID, or a sample value.
_SECRET_WORDS = "api auth bearer credential key login pass private pwd secret token"
_DIGEST_WORDS = r"""
    build checksum commit digest etag fingerprint hash (?<![a-z])id\b integrity md5 order public
    revision sha-?\d trace uuid version
"""
_SAMPLE_WORDS = "dummy example fake placeholder replace sample"

# Path patterns for sample, configuration and generated files.
_SAMPLE_PATHS = r"docs?/ example fixture mock readme sample test \.md$"
_SETTINGS_PATHS = (
    r"config credential deploy secret settings \.env \.ini$ \.pem$ \.ya?ml$"
)
_GENERATED_PATHS = r"checksum lock manifest vendor/ \.log$ \.sum$"


@dataclass(frozen=True)
class SecretModel:
    """A random forest whose trees are SQL expressions voting 0 or 1 on ``candidate.features``."""

    trees: tuple[str, ...]

    @property
    def score_sql(self) -> str:
        return f"array_size(array_remove(array({', '.join(self.trees)}), 0)) / {len(self.trees)}"

    def score_findings(self, findings: DataFrame) -> DataFrame:
        """Add ``score``, the fraction of positive votes. See :func:`fit` for the input schema."""
        candidates = array(struct(_extract_finding_features().alias("features")))
        score_expr = expr(f"transform(score, candidate -> {self.score_sql})[0]")
        return findings.withColumn("score", candidates).withColumn("score", score_expr)


def fit(
    findings: DataFrame, max_findings: int = 100_000, n_trees: int = 25
) -> SecretModel:
    """Train a random forest on labelled findings.

    The input has ``value``, its ``before`` and ``after`` context, ``path`` and ``is_secret``. At
    most ``max_findings`` rows are sampled by hash. Rows missing a value or label are ignored, and
    at least one row must have both.
    """
    valid_df = findings.filter((col("value") != "") & col("is_secret").isNotNull())
    valid_df = valid_df.select("value", "before", "after", "path", "is_secret")
    train_df = sample_training_rows(valid_df, max_findings).select(
        array_to_vector(_extract_finding_features()).alias("features"),
        col("is_secret").cast("double").alias("label"),
    )
    try:
        if not train_df.persist().count():
            raise ValueError("there are no labelled findings to learn from")
        forest = RandomForestClassifier(numTrees=n_trees, maxDepth=8, seed=0).fit(
            train_df
        )
    finally:
        train_df.unpersist()
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretModel(tuple(map(_tree_to_sql, tree_dumps)))


def with_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``n_candidates``, the detected ``secrets`` and the ``redacted`` text.

    Each secret has zero-based ``start`` and ``stop`` code point offsets and a ``score``; its value
    is never included. ``path_col`` names the nullable column holding the document's source path.
    Null text has no candidates and stays null.
    """
    scoring_sql = f"""transform(candidates, candidate -> struct(
        candidate.gap AS gap, candidate.value AS value, {model.score_sql} AS score))"""
    df = docs.select(
        struct("*").alias("row"),
        _extract_candidates("text", path_col).alias("candidates"),
    )
    df = df.withColumn("candidates", expr(scoring_sql))

    segment_lengths = transform(
        "candidates", lambda c: F.length(c.gap) + F.length(c.value)
    )
    df = df.withColumn("stops", _prefix_sums(segment_lengths))

    def build_span(candidate: Column, stop: Column) -> Column:
        start = stop - F.length(candidate.value)
        return struct(
            start.alias("start"), stop.alias("stop"), candidate.score.alias("score")
        )

    def redact_segment(c: Column) -> Column:
        return concat(c.gap, when(c.score >= min_score, MASK).otherwise(c.value))

    suffix = substr("row.text", coalesce(try_element_at("stops", lit(-1)), lit(0)) + 1)
    spans = zip_with("candidates", "stops", build_span)
    new_cols = {
        "n_candidates": size("candidates"),
        "secrets": F.filter(spans, lambda s: s.score >= min_score),
        "redacted": concat(
            array_join(transform("candidates", redact_segment), ""), suffix
        ),
    }
    input_cols = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_cols
    )
    return df.select(
        *input_cols, *(column.alias(name) for name, column in new_cols.items())
    )


def redact(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    length: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``MASK``. Rows without secrets pass through unchanged.

    ``length`` optionally names a text length column to recompute for redacted rows.
    """
    scanned_df = with_secrets(
        docs.select(struct("*").alias("whole"), "text", path_col), model, path_col
    )
    redacted_row = col("whole").withField("text", col("redacted"))
    if length:
        redacted_row = redacted_row.withField(length, F.length("redacted"))
    row = when(size("secrets") > 0, redacted_row).otherwise(col("whole"))
    return scanned_df.select(inline(array(row)))


def _extract_candidates(text_col: str, path_col: str) -> Column:
    """Extract each candidate's ``value``, preceding text (``gap``) and ``features``."""

    def build_candidates(gaps: Column) -> Column:
        return transform(
            regexp_extract_all(text_col, lit(CANDIDATE_REGEX), 0),
            lambda value, i: struct(
                gaps[i].alias("gap"),
                value.alias("value"),
                _extract_features(value, gaps[i], gaps[i + 1], col(path_col)).alias(
                    "features"
                ),
            ),
        )

    # Wrap the gaps in a single-element array so Spark splits once, not once per candidate.
    candidates = transform(array(split(text_col, CANDIDATE_REGEX)), build_candidates)[0]
    return when(col(text_col).rlike(CANDIDATE_REGEX), candidates).otherwise(array())


def _extract_finding_features() -> Column:
    return _extract_features(*map(col, ("value", "before", "after", "path")))


def _extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    def matches_any(text: Column, patterns: str) -> Column:
        return text.rlike(f"(?i){_build_alternation_regex(patterns)}").eqNullSafe(True)

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    length = F.length(value)
    before = substring_index(right(before, lit(_CONTEXT_CHARACTERS)), "\n", -1)
    after = substring_index(left(after, lit(_CONTEXT_CHARACTERS)), "\n", 1)
    features = [
        length,
        match_ratio(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[\W_](?=[^\W_])"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio(r"\d"),
        match_ratio(r"[\W_]"),
        match_ratio(r"\p{XDigit}"),
        match_ratio(f"(?i){_build_alternation_regex(_DICTIONARY)}"),
        value.rlike(f"^{_build_alternation_regex(_KNOWN_PREFIXES)}"),
        matches_any(path, _SAMPLE_PATHS),
        matches_any(path, _SETTINGS_PATHS),
        matches_any(path, _GENERATED_PATHS),
        matches_any(before, _SECRET_WORDS),
        matches_any(
            before,
            rf"""{_build_alternation_regex(_SECRET_WORDS)}\w*[\s"']*[:=][\s"']*$ ://\S+:$""",
        ),
        matches_any(before, rf"{_build_alternation_regex(_DIGEST_WORDS)}\W*$"),
        matches_any(before, _SAMPLE_WORDS) | matches_any(after, _SAMPLE_WORDS),
    ]
    return array(*(feature.cast("double") for feature in features))


def _build_alternation_regex(patterns: str) -> str:
    return f"(?:{'|'.join(sorted(patterns.split(), key=len, reverse=True))})"


def _tree_to_sql(outline: Iterator[str]) -> str:
    """Compile the subtree starting at the next line of MLlib's ``toDebugString`` output to SQL."""
    line = next(outline).strip()
    if leaf := re.fullmatch(r"Predict: (\d)\.0", line):
        return leaf[1]
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(outline)
    _else = next(outline)
    right_sql = _tree_to_sql(outline)
    return f"if(candidate.features[{feature}] <= {threshold}D, {left_sql}, {right_sql})"


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, avoiding the quadratic cost of appending."""

    def scan_step(sums: Column, power: Column) -> Column:
        offset = F.pow(2, power).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    powers = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
    return aggregate(powers, numbers, scan_step)
