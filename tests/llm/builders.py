"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sensorlake.llm.corpus import TABLES
from tests.builders import make_df

SYLLABLES = {
    "en": "th er an in ou st ea wh ing ed ly sh".split(),
    "fi": "ka ll ää uo ks yy hä ii mm pö tt ja".split(),
    "ru": "ст но то на ен ов ни ра во ко ль ый".split(),
}

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """
    key row whole place rank fingerprint component_id group count leaks found score label features
    n_tokens token_ids word position ids start candidates secrets redacted stops host path rule
    verdict part turns entry norm point node copies n_links kept
""".split()


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate deterministic text in a synthetic language, one sentence per line."""
    rng = random.Random(f"{lang} {seed}")
    syllables = SYLLABLES[lang]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 15]).capitalize() + "." for i in range(0, n_words, 15)
    )


LONG_TEXT = generate_text(0, 200_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two  words ",
    "It's 3.14, isn't it?  We'll see...\n\n\tDone   \n x",
    "ÉCOLE İstanbul ǅ e\u0301 \u00a0 \u2003\u3000 x\u0085 y\x1c z \x00 \ufeff \ufffd",
    "日本語のテキスト 👩‍👩‍👧 𝒳 ٣٤",
    "a<|endoftext|>b <|endoftext|> <s></s> <unk> <0x41> ▁x",
    "z" * 5000,
    LONG_TEXT,
]


def table(name_or_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame for a corpus table name or DDL schema; omitted trailing values are null."""
    schema = StructType.fromDDL(TABLES.get(name_or_ddl, name_or_ddl))
    return make_df(schema, (dict(zip(schema.names, row)) for row in rows))


def documents(texts: Iterable[str | None]) -> DataFrame:
    """Build documents from ``texts`` with sequential IDs from 0 and all other columns null."""
    return table("documents", enumerate(texts))


def with_clashes(rows: DataFrame) -> DataFrame:
    extra_columns = [name for name in CLASHING_NAMES if name not in rows.columns]
    return rows.withColumns(dict.fromkeys(extra_columns, lit("extra")))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
