"""Strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode_outer,
    format_string,
    from_json,
    lit,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

# Accept only standard JSON, and lift the string length limit.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse text into a struct if it is exactly one complete JSON object; otherwise return null.

    On its own, ``from_json`` ignores trailing content and may partially parse a truncated object.
    The text is therefore wrapped in an envelope whose last field is parsed only if the entire
    text is well-formed. That field is a checksum of the text, so the input cannot spoof it.

    The result is a generator expression yielding one row per input row, and must be selected as
    a top-level column. This stops Catalyst from inlining the parse into every downstream filter.
    """
    envelope_schema = (
        StructType().add("values", ArrayType(schema)).add("seal", LongType())
    )
    checksum = xxhash64(text)
    wrapped = concat(lit('{"values":['), text, format_string('],"seal":%d}', checksum))

    def extract_single_value(parsed: Column) -> Column:
        is_valid = (parsed["seal"] == checksum) & (size(parsed["values"]) == 1)
        return when(is_valid, parsed["values"][0])

    parsed = array(from_json(wrapped, envelope_schema, JSON_OPTIONS))
    return explode_outer(transform(parsed, extract_single_value))
