"""Strict decoding and encoding of the JSON objects in log files and messages.

Spark's JSON reader is too permissive for truncated or interleaved logs: it ignores text after
the object, and reads numbers and arrays as strings. This module parses the text once into a
variant, and populates each declared column only if its value has the expected JSON type.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    inline,
    is_variant_null,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from logweir.functions.numbers import finite_or_null
from logweir.functions.times import from_epoch_seconds, from_rfc3339
from logweir.schemas import EPOCH_KEYS, ColumnTypes, to_ddl, json_key

WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_SECONDS_TYPE = "decimal(37,25)"

# Maps the first four letters of a variant's type name to its JSON type.
_JSON_TYPES = {
    "STRI": "string",
    "BIGI": "number",
    "DECI": "number",
    "DOUB": "number",
    "BOOL": "boolean",
    "VOID": "null",
    "ARRA": "array",
    "OBJE": "object",
}


def with_json_object(df: DataFrame, json_col: str, data_type: str) -> DataFrame:
    """Add `json_object`: a struct or map if `json_col` is exactly one JSON object, else null.

    Duplicate keys resolve to the last value. Spark supports this only through a session config,
    which this function enables and must leave enabled because the plan is evaluated lazily.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value. Wrapping the text as `[<text>,<hash>]` detects
    # trailing content: the hash is the second element only if the text is one complete value.
    sentinel = xxhash64(json_col)
    wrapped_json = concat(
        lit("["), json_col, lit(","), sentinel.cast("string"), lit("]")
    )
    is_single_value = try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    return (
        df.withColumn("_sealed", try_parse_json(wrapped_json))
        .withColumn(
            "json_object",
            when(is_single_value, try_variant_get("_sealed", "$[0]", data_type)),
        )
        .drop("_sealed")
    )


def decode_objects(
    df: DataFrame, json_col: str, schema: ColumnTypes, probes: Sequence[str] = ()
) -> DataFrame:
    """Add `is_object` and the columns in `schema`, decoded from `json_col`.

    Keys are case-sensitive and top-level. A missing, mistyped or unparseable value becomes null
    without affecting other fields. For each key in `probes`, `has_<key>` indicates whether the
    key has a non-null value.
    """
    # Any JSON value can be cast to string, but only a JSON string can be cast to binary.
    field_types = {
        key: "binary" if data_type == "string" else "variant"
        for key, data_type in json_schema(schema).items()
    } | dict.fromkeys(probes, "variant")
    parsed = col("json_object")
    decoded = struct(
        parsed.isNotNull().alias("is_object"),
        *[
            _decode_field(parsed, json_key(name), data_type).alias(name)
            for name, data_type in schema.items()
        ],
        *[_has_value(parsed[key]).alias(f"has_{key}") for key in probes],
    )
    parsed_df = with_json_object(df, json_col, f"struct<{to_ddl(field_types)}>")
    for key in EPOCH_KEYS.intersection(field_types):
        parsed_df = parsed_df.withColumn(
            f"_{key}_seconds", _parse_decimal(json_col, key, parsed[key])
        )
    # The generator blocks predicate pushdown, which would reparse the JSON for each later filter.
    return parsed_df.select(*df.columns, inline(array(decoded)))


def decode_trusted_objects(
    df: DataFrame, json_col: str, schema: ColumnTypes
) -> DataFrame:
    """Decode JSON written by `encode_object`, skipping strict validation for speed."""
    parsed = from_json(json_col, to_ddl(json_schema(schema)), {"mode": "FAILFAST"})
    return df.select(inline(array(parsed))).toDF(*schema)


def json_schema(schema: ColumnTypes) -> ColumnTypes:
    """Return the schema with column names replaced by their JSON keys."""
    return {json_key(name): data_type for name, data_type in schema.items()}


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_map = create_map(*[lit(item) for pair in _JSON_TYPES.items() for item in pair])
    return type_map[substring(schema_of_variant(value), 1, 4)]


def json_fields(schema: ColumnTypes) -> list[Column]:
    """Alias columns to their JSON keys. NaN and infinity are not valid JSON and become null."""
    return [
        (finite_or_null(name) if data_type == "double" else col(name)).alias(
            json_key(name)
        )
        for name, data_type in schema.items()
    ]


def encode_object(schema: ColumnTypes) -> Column:
    """Serialize the columns in `schema` as a JSON object, omitting nulls."""
    return to_json(struct(*json_fields(schema)), WRITE_OPTIONS)


def _decode_field(parsed: Column, key: str, data_type: str) -> Column:
    value = parsed[key]
    match data_type:
        case "string":
            return value.cast(data_type)
        case "int" | "bigint":
            return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))
        case "double":
            return when(_is_number(value), value.try_cast(data_type))
        case "timestamp":
            rfc3339_ts = from_rfc3339(value.try_cast("binary").cast("string"))
            epoch_ts = from_epoch_seconds(col(f"_{key}_seconds"))
            return coalesce(rfc3339_ts, epoch_ts) if key in EPOCH_KEYS else rfc3339_ts
    raise ValueError(f"JSON values cannot be decoded as {data_type}")


def _parse_decimal(json_col: str, key: str, value: Column) -> Column:
    """Parse a JSON number as a decimal, returning null for other types.

    The variant parser rounds numbers in scientific notation, so those are reparsed from the text.
    """
    literal = regexp_extract(json_col, rf'(?s)\A.*"{key}"\s*:\s*([-+.\deE]+)', 1)
    truncated = regexp_replace(literal, r"(\.\d{25})\d+", "$1")
    was_rounded = schema_of_variant(value) == "DOUBLE"
    literal_matches_value = literal.try_cast("double") == value.try_cast("double")
    return (
        when(value.try_cast("binary").isNotNull(), None)
        .when(was_rounded & literal_matches_value, truncated.try_cast(_SECONDS_TYPE))
        .when(_is_number(value), value.try_cast(_SECONDS_TYPE))
    )


def _is_number(value: Column) -> Column:
    numeric_prefixes = [
        prefix for prefix, name in _JSON_TYPES.items() if name == "number"
    ]
    return substring(schema_of_variant(value), 1, 4).isin(numeric_prefixes)


def _has_value(value: Column) -> Column:
    return value.isNotNull() & ~is_variant_null(value)
