"""Traversal of the pagination cursors in each sensor's history pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract,
    struct,
    try_url_decode,
    when,
)

from hazelake.collectors.pages import get_latest_valid_pages
from hazelake.operators.graphs import find_reachable_nodes
from hazelake.sources.scratch import materialize

_CURSOR_PARAM_PATTERN = r"^[^?#]*\?(?:[^#]*?&)??cursor=([^&#]*)"


def resolve_cursor_chains(history_pages: DataFrame) -> DataFrame:
    """Return each sensor's backfill status and the cursor to resume from.

    A chain starts at the null cursor. Its status is `complete` if it reaches a page with no
    results or no next link, `broken` if a required cursor has no valid page, and `loop` otherwise.
    """
    pages = _build_page_links(history_pages)
    reachable_nodes = find_reachable_nodes(
        pages.withColumn("reached", isnull("node.cursor"))
    )
    is_visited = isnotnull("visited")
    chains = (
        pages.join(reachable_nodes.withColumn("visited", lit(True)), "node", "left")
        .groupBy(col("node.sensor_id").alias("sensor_id"))
        .agg(
            count_if(is_visited).alias("pages"),
            F.sum(when(is_visited, col("records"))).alias("records"),
            count_if(~is_visited).alias("unreached_pages"),
            F.max(when(is_visited, col("ending"))).alias("ending"),
            F.max(when(is_visited, col("missing_cursor"))).alias("resume_cursor"),
        )
    )
    status = when(col("pages") == 0, "broken").otherwise(
        coalesce("ending", lit("loop"))
    )
    return (
        history_pages.select("sensor_id")
        .distinct()
        .join(chains, "sensor_id", "left")
        .fillna(0, ["pages", "records", "unreached_pages"])
        .withColumn("status", status)
        .select(
            "sensor_id",
            "status",
            "pages",
            "records",
            "resume_cursor",
            "unreached_pages",
        )
    )


def _build_page_links(history_pages: DataFrame) -> DataFrame:
    """Build a `node` per valid page, with its successor (`jump`) or terminal status (`ending`)."""
    raw_cursor = nullif(regexp_extract("next_link", _CURSOR_PARAM_PATTERN, 1), lit(""))
    next_cursor = coalesce(try_url_decode(raw_cursor), raw_cursor)
    has_next = (col("records") > 0) & (col("next_link") != "")
    pages = materialize(
        get_latest_valid_pages(history_pages).select(
            _node_key(col("page_cursor")).alias("node"),
            when(has_next, _node_key(next_cursor)).alias("wanted"),
            "records",
        )
    )
    existing_nodes = pages.select(col("node").alias("jump"))
    is_missing = isnull("jump")
    return pages.join(
        existing_nodes, coalesce("wanted", "node") == col("jump"), "left"
    ).select(
        "node",
        "records",
        when(isnotnull("wanted"), col("jump")).alias("jump"),
        when(isnull("wanted"), "complete").when(is_missing, "broken").alias("ending"),
        when(is_missing, col("wanted.cursor")).alias("missing_cursor"),
    )


def _node_key(cursor: Column) -> Column:
    return struct("sensor_id", cursor.alias("cursor"))
