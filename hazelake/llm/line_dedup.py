"""Line-level deduplication across a corpus, based on winnowing line hashes.

A window is `window_lines` consecutive lines, or fewer if they contain at least `window_chars`
characters. Following Schleimer et al., "Winnowing" (2003), the minimum line hash of each window is
selected as a fingerprint. Identical windows select the same line, so every duplicate window is
guaranteed to share a fingerprint with its first occurrence.

Positions that share a fingerprint are joined and extended backwards and forwards, line by line.
Pairwise comparison would be quadratic for a frequent line, so the resulting windows are grouped by
content instead, and the earliest in each group is kept. Overlapping duplicate windows are then
merged into maximal line ranges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from hazelake.llm.documents import document_key, text_or_empty
from hazelake.llm.groups import join_group_summaries, aggregate_salted_groups, with_salt
from hazelake.sources.scratch import materialize

WINDOW_LINES = 3
WINDOW_CHARS = 200


def drop_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES, window_chars: int = WINDOW_CHARS
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_lines`, `n_removed` and `removed_runs` per row.

    A line is removed if it is in a window that also starts earlier, in the same document or one
    with a smaller id. Lines are trimmed of spaces, tabs and carriage returns before comparison.
    Blank lines are ignored in matching and removed only inside a duplicate window. Each entry in
    `removed_runs` holds the zero-based `first` and `last` line numbers of a removed range.

    Null text stays null and counts as one blank line; long text is scanned in full. Null ids sort
    first, and ties on id are broken by text hash. Rows with the same id and text are treated as
    one document and get the same result. Empty input returns no rows.
    """
    if window_lines < 1 or window_chars < 1:
        raise ValueError("window_lines and window_chars must be positive")
    hashed = materialize(docs.select(document_key(), _hash_lines().alias("lines")))
    anchors = _find_shared_fingerprints(hashed, window_lines, window_chars)
    candidates = _extend_anchors(
        hashed.join(anchors, "identity"), window_lines, window_chars
    )
    ranges = materialize(_merge_duplicate_ranges(_find_duplicate_windows(candidates)))
    texts = docs.select(document_key(), col("text").cast("string"))
    # The ranges grow with the corpus, so never broadcast them. A hash join avoids sorting texts.
    return _remove_marked_lines(
        texts.join(ranges.hint("shuffle_hash"), "identity", "left")
    )


def _hash_lines() -> Column:
    """Return an array with the `hash`, `number` and `chars` of each non-blank line."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        digest = unhex(md5(line)).alias("hash")
        return struct(
            digest, line_number.alias("number"), F.length(line).alias("chars")
        )

    lines = transform(
        split(text_or_empty(), "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    return F.filter(transform(lines, build_line_struct), lambda line: line["chars"] > 0)


def _is_complete_window(lines: Column, window_lines: int, window_chars: int) -> Column:
    n_chars = aggregate(lines, lit(0), lambda acc, line: acc + line["chars"])
    return (size(lines) == window_lines) | (n_chars >= window_chars)


def _min_hash_position(lines: Column) -> Column:
    """Return the zero-based position of the minimum line hash, taking the leftmost on a tie."""
    return (array_position(lines["hash"], array_min(lines["hash"])) - 1).cast("int")


def _find_shared_fingerprints(
    hashed: DataFrame, window_lines: int, window_chars: int
) -> DataFrame:
    """Return each document's `anchors`: positions of fingerprints that repeat in the corpus."""

    def find_min_positions(_: Column, start: Column) -> Column:
        def find_min_position(length: Column) -> Column:
            window = F.slice("lines", start + 1, length)
            return when(
                _is_complete_window(window, window_lines, window_chars),
                start + _min_hash_position(window),
            )

        return array_compact(
            transform(sequence(lit(1), lit(window_lines)), find_min_position)
        )

    def build_fingerprint(position: Column) -> Column:
        return struct(
            position.alias("place"), get("lines", position)["hash"].alias("hash")
        )

    positions = array_distinct(flatten(transform("lines", find_min_positions)))
    fingerprints = materialize(
        hashed.select("identity", inline(transform(positions, build_fingerprint)))
    )
    fingerprints = with_salt(fingerprints, "identity")
    shared_hashes = aggregate_salted_groups(
        fingerprints, ["hash"], count("*").alias("places")
    ).filter("places > 1")
    matched = join_group_summaries(fingerprints, shared_hashes, ["hash"], "left_semi")
    return matched.groupBy("identity").agg(collect_set("place").alias("anchors"))


def _extend_anchors(
    anchored_docs: DataFrame, window_lines: int, window_chars: int
) -> DataFrame:
    """Extend each anchor into the windows that select it, returning their hashes and bounds."""
    extents = [
        (before, after)
        for before in range(window_lines)
        for after in range(window_lines - before)
    ]

    def build_window(anchor: Column, extent: Column) -> Column:
        before, after = extent[0], extent[1]
        window = F.slice("lines", anchor - before + 1, before + 1 + after)
        in_bounds = (anchor >= before) & (anchor + after < size("lines"))
        selects_anchor = _is_complete_window(window, window_lines, window_chars) & (
            _min_hash_position(window) == before
        )
        return when(in_bounds, when(selects_anchor, window))

    def build_windows(anchor: Column) -> Column:
        extent_array = array(*(lit(list(extent)) for extent in extents))
        return array_compact(
            transform(extent_array, lambda extent: build_window(anchor, extent))
        )

    windows = explode(flatten(transform("anchors", build_windows)))
    concatenated_hashes = aggregate("run.hash", lit(b""), lambda acc, x: concat(acc, x))
    return anchored_docs.select("identity", windows.alias("run")).select(
        "identity",
        unhex(md5(concatenated_hashes)).alias("content"),
        array_min("run.number").alias("first"),
        array_max("run.number").alias("last"),
    )


def _find_duplicate_windows(candidates: DataFrame) -> DataFrame:
    candidates = with_salt(materialize(candidates), "identity")
    position = struct("identity", "first")
    bounds = F.min(position).alias("earliest"), F.max(position).alias("latest")
    duplicate_groups = aggregate_salted_groups(candidates, ["content"], *bounds).filter(
        "earliest < latest"
    )
    matched = join_group_summaries(
        candidates, duplicate_groups.drop("latest"), ["content"]
    )
    return matched.filter(position > col("earliest")).select(
        "identity", "first", "last"
    )


def _merge_duplicate_ranges(duplicates: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent duplicate ranges into sorted `removed_runs`."""
    window_spec = Window.partitionBy("identity").orderBy("first", "last")
    prev_max_end = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_range_start = coalesce(col("first") > prev_max_end + 1, lit(True))
    return (
        duplicates.withColumn("opens", is_range_start)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("identity", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("identity")
        .agg(sort_array(collect_list(struct("first", "last"))).alias("removed_runs"))
    )


def _remove_marked_lines(marked_docs: DataFrame) -> DataFrame:
    """Keep the slices between `removed_runs`, using one step per range rather than per line."""
    with_lines = marked_docs.withColumns(
        {
            "lines": split(text_or_empty(), "\n"),
            "removed_runs": coalesce("removed_runs", array()),
        }
    )
    retained_slices = zip_with(
        array_prepend("removed_runs.last", -1),
        array_append("removed_runs.first", size("lines")),
        lambda prev_end, next_start: F.slice(
            "lines", prev_end + 2, next_start - prev_end - 1
        ),
    )
    return with_lines.withColumn("kept", flatten(retained_slices)).select(
        "identity.doc_id",
        when(col("text").isNotNull(), array_join("kept", "\n")).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size("kept")).cast("long").alias("n_removed"),
        "removed_runs",
    )
