"""Strict JSON parsing that returns null for malformed input instead of failing the job."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    from_json,
    json_array_length,
    lit,
    schema_of_variant,
    substring_index,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, StructType

from hazelake.schemas import BOOLEAN, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps Spark variant type names to JSON types. All unlisted types are numeric.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row. Use only as a top-level column expression.

    Predicate pushdown inlines a column's expression into every filter, so five checks on a
    parsed payload would parse it five times. Spark does not inline generator expressions.
    """
    return explode(array(expression))


def parse_json_fields(text: Column, schema: StructType) -> Column:
    """Parse a JSON object using `schema`. Missing fields and type mismatches become null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def with_parsed_json(
    df: DataFrame, name: str, text: Column | str, schema: DataType
) -> DataFrame:
    """Parse the JSON in `text` into column `name`, or null if malformed or of the wrong type.

    A missing or mistyped field becomes null without affecting other fields. `from_json` alone
    cannot distinguish `{}` from malformed input and ignores trailing content. To detect malformed
    input, the text is wrapped in an envelope whose sentinel field is only reached after a complete
    value. Input could still close or extend that envelope, but would then not be a valid single
    array element, which `json_array_length` checks by scanning tokens without building values.
    """
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    wrapped = concat(lit('{"content":'), text, lit(',"complete":true}'))
    envelope = when(is_single_value, wrapped)
    parsed = parse_json_fields(envelope, build_schema(content=schema, complete=BOOLEAN))
    content = when(col(name)["complete"], col(name)["content"])
    return df.withColumn(name, evaluate_once(parsed)).withColumn(name, content)


def finite_or_null(column: str) -> Column:
    """Replace non-finite values with null. JSON numbers that overflow a double parse as infinity."""
    return when(F.abs(column) < math.inf, col(column))


def json_type(variant: Column) -> Column:
    """Return the original JSON type: `string`, `number`, `boolean`, `null`, `array` or `object`."""
    spark_type = coalesce(
        substring_index(schema_of_variant(variant), "<", 1), lit("VOID")
    )
    type_map = create_map(*[lit(name) for pair in _JSON_TYPES.items() for name in pair])
    return coalesce(try_element_at(type_map, spark_type), lit("number"))


def string_or_null(variant: Column) -> Column:
    """Return the value of a JSON string, or null for any other JSON type."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))
