"""Test winnowing-based line deduplication against a brute-force sliding-window reference."""

import random

import pytest

from hazelake.llm.line_dedup import drop_repeated_lines
from hazelake.llm.queries import repeated_lines_removed
from tests.llm.corpora import make_corpus, collect_sorted_rows


def reference_line_dedup(texts, window_lines=3, window_chars=200):
    seen, result = set(), []
    for doc_id, text in texts.items():
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_lines = [
            (n, line.strip(" \t\r"))
            for n, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(nonblank_lines)):
            for stop in range(
                start + 1, min(start + window_lines, len(nonblank_lines)) + 1
            ):
                indices, window = zip(*nonblank_lines[start:stop])
                if len(window) == window_lines or sum(map(len, window)) >= window_chars:
                    if window in seen:
                        removed_indices.update(range(indices[0], indices[-1] + 1))
                    seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result.append((doc_id, text and deduped_text, len(lines), len(removed_indices)))
    return result


def collect_dedup_results(result):
    return collect_sorted_rows(result, "doc_id", "text", "n_lines", "n_removed")


@pytest.mark.parametrize("window", [(1, 200), (3, 12), (4, 200)])
def test_matches_reference_on_low_cardinality_lines(spark, as_on_a_cluster, window):
    rng = random.Random(0)
    lines = ["a", " a\r", "b", "c", "d", "", "eleven long", "a longer line"]
    texts = {n: "\n".join(rng.choices(lines, k=rng.randrange(20))) for n in range(60)}
    result = drop_repeated_lines(make_corpus(spark, texts.items()), *window)
    assert collect_dedup_results(result) == reference_line_dedup(texts, *window)


def test_extends_match_to_full_duplicate_run(spark):
    rows = [(1, "x\na\nb\nc\nd\ne\ny"), (2, "z\na\nb\n\nc\nd\ne\nw\na\nb")]
    _, second_doc = collect_sorted_rows(
        drop_repeated_lines(make_corpus(spark, rows)), "doc_id", "text", "removed_runs"
    )
    assert second_doc == (2, "z\nw\na\nb", [(1, 6)])


def test_handles_edge_cases(spark):
    repeated_run = "a\nb\nc"
    long_text = "\n".join(map(str, range(20_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, repeated_run),
        (None, repeated_run),
        (4, "d\ne\nf"),
        (4, "d\ne\nf"),
    ]
    rows += [(4, f"g\n{repeated_run}"), (5, f"{long_text}\n{long_text}")]
    assert collect_dedup_results(drop_repeated_lines(make_corpus(spark, rows))) == [
        (None, repeated_run, 3, 0),
        (1, None, 1, 0),
        (2, "", 1, 0),
        (3, "", 3, 3),
        (4, "d\ne\nf", 3, 0),
        (4, "d\ne\nf", 3, 0),
        (4, "g", 4, 3),
        (5, long_text, 40_000, 20_000),
    ]
    assert drop_repeated_lines(make_corpus(spark, [])).count() == 0


def test_matches_reference_on_dataset(spark, corpus_dir, texts):
    expected = reference_line_dedup(texts)
    assert any(n_removed for *_, n_removed in expected)
    assert collect_dedup_results(repeated_lines_removed(spark, corpus_dir)) == expected
