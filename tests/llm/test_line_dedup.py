import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, xxhash64

from rollcall.llm.line_dedup import deduplicate_lines
from rollcall.llm.repeat_filter import build_duplicate_filter
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    lowercase_ascii,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

RESULT_COLUMNS = ("n_lines", "n_dropped", "kept_text")


def by_hand(rows, choose_survivor):
    def normalize(line):
        return lowercase_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    survivor_by_line = {
        line: choose_survivor(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None or survivor_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.parametrize(
    ("keep", "choose", "large"), [("first", min, False), ("last", max, True)]
)
def test_edge_case_and_random_rows_match_brute_force(
    spark, request, keep, choose, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    base_lines = [
        f"{number:02}" + char * size
        for number in range(12)
        for char in "xé😀"
        for size in (37, 38)
    ]
    padding_templates = ["{}", " {}\r", "\x0b{}\t", " {}"]

    def generate_line():
        return rng.choice(padding_templates).format(
            rng.choice([str, str.upper])(rng.choice(base_lines))
        )

    texts = [
        *EDGE_CASE_TEXTS * 5,
        *(
            "\n".join(generate_line() for _ in range(rng.randrange(9)))
            for _ in range(130)
        ),
    ]
    texts.append("\n".join(generate_line() for _ in range(30_000)))
    rows = [(rng.choice([None, 100, *[i] * 8]), text) for i, text in enumerate(texts)]
    rows += rows[-30:-10]
    result_df = deduplicate_lines(
        with_clashing_columns(documents(spark, rows), *RESULT_COLUMNS), keep=keep
    )
    expected = list(by_hand(rows, choose))
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", *RESULT_COLUMNS), expected
    )
    assert sum(0 < row[2] < row[1] for row in expected) > 20
    assert_other_columns_preserved(result_df)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("max_bytes", "most_suspected"),
    [(10**6, 4_000), (1, 200_000)],
    ids=["roomy", "overfull"],
)
def test_duplicate_filter_has_no_false_negatives_within_or_across_partitions(
    spark, max_bytes, most_suspected
):
    local_duplicates_df = spark.range(-200, 0, numPartitions=1).selectExpr(
        "floor(id / 2) AS id"
    )
    ids_df = (
        spark.range(200_000, numPartitions=5)
        .union(spark.range(0, 200_000, 1000))
        .union(local_duplicates_df)
    )
    candidates_df = ids_df.filter(
        build_duplicate_filter(ids_df, xxhash64("id"), max_bytes)
    )
    counts = dict(
        candidates_df.groupBy(expr("id < 0 OR id % 1000 = 0")).count().collect()
    )
    assert counts[True] == 600 and counts[False] <= most_suspected
