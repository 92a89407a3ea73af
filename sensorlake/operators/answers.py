"""Validate and profile raw provider responses, and wrap them in snapshots unchanged.

Responses are not filtered by a schema, so unexpected fields and arrays still reach the raw folder.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    flatten,
    from_json,
    lit,
    map_filter,
    map_keys,
    map_values,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    transform_values,
    when,
)
from pyspark.sql.types import StructType, VariantType

from sensorlake import schemas
from sensorlake.functions.json_text import JSON_OPTIONS, parse_json_object
from sensorlake.functions.quality import first_matching_rule

OK = "ok"
ERROR = "error"
UNREADABLE = "unreadable"

_HEADER_FIELDS = [field for field in schemas.snapshot() if field.name != "payload"]


def validate_responses(requests: DataFrame) -> DataFrame:
    """Add the validation ``outcome`` of each ``answer``, and a ``failure_text`` for failures.

    A response that isn't one complete JSON object is unreadable, with its raw text as the failure
    text. An object whose ``error`` field is true is an error, with ``reason`` as the failure text.
    """
    error_schema = StructType().add("error", VariantType()).add("reason", "string")
    rules = {UNREADABLE: col("said").isNull(), ERROR: to_json("said.error") == "true"}
    failure_text = when(rules[UNREADABLE], col("answer")).when(
        rules[ERROR], col("said.reason")
    )
    return (
        requests.withColumn("said", parse_json_object(col("answer"), error_schema))
        .withColumns(
            {"outcome": first_matching_rule(rules, OK), "failure_text": failure_text}
        )
        .drop("said")
    )


def serialize_snapshots(requests: DataFrame) -> DataFrame:
    """Add ``body``: single-line JSON with the ``filename``, request metadata and response.

    The response is embedded verbatim, except that line breaks, which JSON ignores, become spaces.
    """
    metadata = struct("filename", *(field.name for field in _HEADER_FIELDS))
    header = regexp_replace(
        to_json(metadata, {"ignoreNullFields": "false"}), r"\}\z", ""
    )
    payload = regexp_replace("answer", r"[\r\n]", " ")
    return requests.withColumn(
        "body", concat(header, lit(',"payload":'), payload, lit("}"))
    )


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse each ``body`` into header columns, an ``is_object`` flag and the ``answer`` payload."""
    schema = StructType(list(_HEADER_FIELDS)).add("payload", "string")
    return snapshots.withColumn(
        "snapshot", parse_json_object(col("body"), schema)
    ).select(
        *snapshots.columns,
        *(f"snapshot.{field.name}" for field in _HEADER_FIELDS),
        col("snapshot").isNotNull().alias("is_object"),
        col("snapshot.payload").alias("answer"),
    )


def profile_responses(validated_df: DataFrame) -> DataFrame:
    """List each response's hourly ``variables`` and count their non-null values.

    Expects the output of :func:`validate_responses`.
    """

    def cast_to_array(_: Column, value: Column) -> Column:
        return value.try_cast("array<string>")

    is_readable = col("outcome") != UNREADABLE
    hourly = from_json("answer", "hourly map<string, variant>", JSON_OPTIONS)["hourly"]
    arrays = map_filter(
        transform_values(hourly, cast_to_array), lambda _, value: value.isNotNull()
    )
    values = array_compact(flatten(map_values("lists")))
    return validated_df.withColumn(
        "lists", when(is_readable, coalesce(arrays, create_map()))
    ).select(
        "filename",
        "outcome",
        "failure_text",
        when(is_readable, col("answer")).alias("answer_json"),
        sort_array(map_keys("lists")).alias("variables"),
        array_size(values).cast("long").alias("n_values"),
    )
