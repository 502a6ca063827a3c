import random
from collections import defaultdict
from os.path import commonprefix

from pollhouse.llm import jobs, suffix_array
from pollhouse.llm.line_dedup import delete_repeated_runs
from pollhouse.session import scratch_tables
from tests.llm.corpus import documents, split_words
from tests.support import assert_same_rows, create_df, collect_sorted_tuples


def deduplicate_lines_brute_force(rows):
    seen_suffixes, results = defaultdict(list), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        lines, deleted_indices = [] if text is None else text.split("\n"), set()
        for start, line in enumerate(lines):
            longest_match = max(
                (
                    commonprefix([lines[start:], suffix])
                    for suffix in seen_suffixes[line]
                ),
                key=len,
                default=[],
            )
            if split_words("\n".join(longest_match)):
                deleted_indices.update(range(start, start + len(longest_match)))
            seen_suffixes[line].append(lines[start:])
        deduplicated_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in deleted_indices
        )
        results[doc_id] = {
            "doc_id": doc_id,
            "text": deduplicated_text,
            "n_lines": len(lines),
            "n_deleted_lines": len(deleted_indices),
        }
    return [results[doc_id] for doc_id, _ in rows]


def test_job_matches_brute_force(spark, corpus):
    assert_same_rows(
        jobs.line_run_dedup(spark, corpus.folder),
        deduplicate_lines_brute_force(corpus.rows),
    )


def test_removes_maximal_runs_and_preserves_other_columns(spark):
    texts = [
        "a b\n\nc d\ne\nend",
        "new\na b\n\nc d\ne\nother\na b",
        "a b\n\nc d",
        "one two three four five\n" * 3,
    ]
    df = documents(spark, enumerate(texts)).selectExpr(
        "*", "7 AS runs", "8 AS `row`", "9 AS n_lines"
    )
    result_df = delete_repeated_runs(df)
    assert result_df.columns == [
        "doc_id",
        "text",
        "runs",
        "row",
        "n_lines",
        "n_deleted_lines",
    ]
    assert collect_sorted_tuples(result_df) == [
        (0, texts[0], 7, 8, 5, 0),
        (1, "new\nother", 7, 8, 7, 5),
        (2, "", 7, 8, 3, 3),
        (3, "one two three four five\n", 7, 8, 4, 2),
    ]


def test_deduplicates_short_header_and_footer_and_preserves_blank_lines(spark):
    bodies = [f"opening {i}\n\n \nclosing {i}" for i in range(60)]
    texts = [f"Home\n{body}\nAll rights reserved." for body in bodies]
    result_df = delete_repeated_runs(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(result_df, "doc_id", "text") == list(
        enumerate([texts[0], *bodies[1:]])
    )


def test_suffix_array_and_repeated_substrings_match_brute_force_across_sections(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_array, "_SECTION", "shiftright(slot, 3)")
    monkeypatch.setattr(suffix_array, "_REGION", "shiftright(slot, 6)")
    rng = random.Random(4)
    sequences = [rng.choices([1, 1, 2, 3], k=rng.randint(1, 16)) for _ in range(60)] + [
        [1] * 17,
        [1, 2] * 8,
        [1] * 9,
    ]
    rows, suffixes = [], {}
    for seq_id, sequence in enumerate(sequences):
        for offset, symbol in enumerate(sequence):
            rows.append(
                (
                    100 * seq_id + offset,
                    symbol,
                    100 * seq_id,
                    100 * seq_id + len(sequence),
                )
            )
            suffixes[100 * seq_id + offset] = sequence[offset:]
    sorted_positions = sorted(
        suffixes, key=lambda position: (suffixes[position], position)
    )

    def compute_lcp_length(a, b):
        return len(commonprefix([suffixes[a], suffixes[b]]))

    with scratch_tables(spark, "test") as materialize:
        symbols_df = create_df(
            spark, "position bigint, symbol bigint, start bigint, stop bigint", rows
        )
        suffix_array_df = suffix_array.build_suffix_array(symbols_df, materialize)
        expected = list(
            zip(
                sorted_positions,
                [0, *map(compute_lcp_length, sorted_positions, sorted_positions[1:])],
                strict=True,
            )
        )
        assert [
            row[1:]
            for row in collect_sorted_tuples(suffix_array_df, "slot", "position", "lcp")
        ] == expected
        match_lengths = {
            a: max((compute_lcp_length(a, b) for b in suffixes if b < a), default=0)
            for a in suffixes
        }
        assert collect_sorted_tuples(
            suffix_array.find_repeated_substrings(suffix_array_df, materialize)
        ) == [item for item in match_lengths.items() if item[1]]
