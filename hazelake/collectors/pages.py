"""Parse fetched API pages and extract their records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    isnull,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from hazelake.functions.parsing import parse_json_fields, with_parsed_json
from hazelake.operators.ranking import first_per_key
from hazelake.schemas import STRING, build_schema

HTTP_OK = 200


def parse_page_body(
    pages: DataFrame, record_schema: StructType | None = None
) -> DataFrame:
    """Replace `body` with parsed `content`, which is null if the body is not a JSON object.

    Elements of `results` are parsed with `record_schema` if given, or kept as JSON strings.
    A non-object element nulls the whole typed array, so only the affected pages are reparsed
    element by element.
    """
    parsed = with_parsed_json(
        pages, "content", "body", _build_body_schema(record_schema or STRING)
    )
    if record_schema is None:
        return parsed.drop("body")
    needs_reparse = isnull("content.results")
    reparsed = with_parsed_json(
        parsed, "texts", when(needs_reparse, col("body")), _build_body_schema(STRING)
    )
    results = transform(
        "texts.results", lambda element: parse_json_fields(element, record_schema)
    )
    fallback_content = col("texts").withField("results", results)
    content = when(needs_reparse, fallback_content).otherwise(col("content"))
    return reparsed.withColumn("content", content).drop("body", "texts")


def parse_valid_pages(
    pages: DataFrame, record_schema: StructType | None = None
) -> DataFrame:
    """Keep HTTP 200 pages with a `results` array, adding `records` (its size) and `next_link`."""
    page_cols = {
        "results": col("content.results"),
        "records": array_size("content.results").cast("long"),
        "next_link": col("content.links.next"),
    }
    parsed = parse_page_body(pages.filter(col("http_status") == HTTP_OK), record_schema)
    return parsed.withColumns(page_cols).drop("content").filter("results IS NOT NULL")


def get_latest_valid_pages(
    history_pages: DataFrame, record_schema: StructType | None = None
) -> DataFrame:
    """Return the latest valid page for each sensor and cursor."""
    sort_order = [desc("fetched_at"), desc("page_id")]
    valid_pages = parse_valid_pages(history_pages, record_schema)
    return first_per_key(valid_pages, ["sensor_id", "page_cursor"], sort_order)


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per `record`, with a 1-based `record_no`."""
    exploded = pages.select("*", posexplode("results").alias("record_no", "record"))
    return exploded.drop("results").withColumn("record_no", col("record_no") + 1)


def _build_body_schema(element_type: DataType) -> StructType:
    return build_schema(
        results=ArrayType(element_type), links=build_schema(next=STRING)
    )
