"""Synthetic labelled findings to bootstrap the secret scanner before any have been reviewed.

All values are generated from hashes; none is a real credential. Union these examples with reviewed
findings from your own corpus as they become available.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    base64,
    col,
    expr,
    lit,
    pmod,
    regexp_replace,
    sha2,
    substring_index,
    unhex,
    xxhash64,
)

# SQL expressions that build values from random hex digits (hex), random alphanumeric characters
# (alnum), a random number (n) and three random words (w).
_RANDOM_VALUES = [
    "left(hex, 32)",
    "left(hex, 40)",
    "upper(left(hex, 40))",
    "left(hex, 64)",
]
_RANDOM_TOKENS = [
    "left(alnum, 24 + n % 24)",
    "base64(unhex(left(hex, 48 + n % 9 * 2)))",
]
_SERVICE_TOKENS = [
    "'AKIA' || upper(left(alnum, 16))",
    "'AIza' || left(alnum, 35)",
    "'ghp_' || left(alnum, 36)",
    "'sk_live_' || left(alnum, 24)",
    "'xoxb-' || n || '-' || left(alnum, 24)",
    "'eyJ' || left(alnum, 17) || '.eyJ' || alnum || '.' || reverse(alnum)",
    "concat_ws('\\n', '-----BEGIN PRIVATE KEY-----', repeat(alnum, 1 + n % 20), "
    "'-----END PRIVATE KEY-----')",
]
_PASSWORDS = [
    "left(alnum, 8 + n % 12)",
    "left(alnum, 5) || '!' || right(alnum, 4 + n % 6)",
]
_PLACEHOLDERS = [
    "upper(concat_ws('_', 'your', w[0], w[1], 'here'))",
    "'<' || w[0] || '-' || w[1] || '>'",
    "'$' || '{' || upper(w[0] || '_' || w[1]) || '}'",
    "'settings.get_' || w[0] || '()'",
    "'[' || upper(w[0]) || ']'",
    "repeat('x', 8 + n % 30)",
    "repeat('*', 6 + n % 20)",
    "repeat('0', 8 + n % 33)",
    "w[0] || w[1]",
]
_NAMES = [
    "w[0] || initcap(w[1]) || initcap(w[2]) || 'Handler' || n % 10",
    "concat_ws('/', 'src', w[0], w[1], 'v' || n % 10, w[2])",
    "concat_ws('-', w[0], w[1], 2000 + n % 30, w[2])",
    "upper(translate(left(hex, 20 + n % 9), '0123456789', 'eainorstlu'))",
    "translate(left(hex, 20 + n % 12), 'abcdef', '123456')",
    "regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')",
]
_WORDS = "access account api client config data key password request secret service token user"

# Templates for the context surrounding a value.
_ASSIGNMENT_TEMPLATES = [
    'api_key = "{}"',
    "password: {}",
    'token = "{}"',
    "export SECRET_KEY={}",
    '"client_secret": "{}",',
    "postgres://admin:{}@db.example.com/app",
]
_MENTION_TEMPLATES = ["Authorization: Bearer {}", "my access token is {} for now"]
_DIGEST_TEMPLATES = [
    "commit {}",
    "sha256: {}",
    'checksum = "{}"',
    '"etag": "{}",',
    "trace id={} took 5 ms",
]
_PROSE_TEMPLATES = ["and then {} was shown on the page", "{}", "see {}, which follows"]

# Document source paths.
_ANY_PATHS = [
    "",
    "crawl",
    "forum/thread",
    "src/app/client.py",
    "config/settings.yaml",
    ".env",
]
_SAMPLE_PATHS = ["docs/setup.md", "tests/fixtures/login.py", "examples/.env.example"]
_GENERATED_PATHS = ["package-lock.json", "go.sum", "build.log"]

# Each case is (value expressions, context templates, paths, is_secret label).
_CASES = [
    (
        _RANDOM_VALUES + _RANDOM_TOKENS,
        _ASSIGNMENT_TEMPLATES + _MENTION_TEMPLATES,
        _ANY_PATHS,
        True,
    ),
    (_PASSWORDS, _ASSIGNMENT_TEMPLATES, _ANY_PATHS, True),
    (
        _SERVICE_TOKENS,
        _ASSIGNMENT_TEMPLATES + _PROSE_TEMPLATES,
        _ANY_PATHS + _SAMPLE_PATHS + _GENERATED_PATHS,
        True,
    ),
    (_RANDOM_TOKENS, _PROSE_TEMPLATES, _ANY_PATHS, True),
    (_PLACEHOLDERS, _ASSIGNMENT_TEMPLATES, _ANY_PATHS + _SAMPLE_PATHS, False),
    (
        _RANDOM_VALUES + _PASSWORDS,
        ['dummy_token = "{}"', "key: {} # fake"],
        _SAMPLE_PATHS,
        False,
    ),
    (
        _RANDOM_VALUES + _RANDOM_TOKENS,
        _DIGEST_TEMPLATES,
        _ANY_PATHS + _GENERATED_PATHS,
        False,
    ),
    (_RANDOM_TOKENS, _PROSE_TEMPLATES, _GENERATED_PATHS, False),
    (
        _RANDOM_VALUES + _NAMES,
        _PROSE_TEMPLATES + _DIGEST_TEMPLATES,
        _ANY_PATHS + _SAMPLE_PATHS,
        False,
    ),
]


def generate_training_examples(
    spark: SparkSession, count: int = 3600, seed: int = 0
) -> DataFrame:
    """Generate synthetic rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""

    def choice_expr(options: list[str], salt: str) -> str:
        return f"elt(1 + pmod(hash(n, '{salt}'), {len(options)}), {', '.join(options)})"

    def quote_literals(texts: list[str]) -> list[str]:
        return [f"'{text}'" for text in texts]

    words_sql = ", ".join(
        choice_expr(quote_literals(_WORDS.split()), f"word {i}") for i in range(3)
    )
    case_exprs = [
        f"""struct({choice_expr(values, "value")} AS value, {choice_expr(quote_literals(templates), "around")} AS around,
            {choice_expr(quote_literals(paths), "path")} AS path, {is_secret} AS is_secret)"""
        for values, templates, paths, is_secret in _CASES
    ]
    return (
        spark.range(count, numPartitions=1)
        .select(pmod(xxhash64("id", lit(seed)), 10**9).cast("int").alias("n"))
        .withColumn("hex", sha2(col("n").cast("string"), 512))
        .withColumn("w", expr(f"array({words_sql})"))
        .withColumn("alnum", regexp_replace(base64(unhex("hex")), "[^A-Za-z0-9]", ""))
        .selectExpr(
            f"inline(array(array({', '.join(case_exprs)})[n % {len(case_exprs)}]))"
        )
        .select(
            "value",
            substring_index("around", "{}", 1).alias("before"),
            substring_index("around", "{}", -1).alias("after"),
            "path",
            "is_secret",
        )
    )
