import random
import re
from collections import Counter, defaultdict

from rollcall.llm.quality_rules import QualityLimits, apply_quality_rules
from rollcall.llm.queries import quality_verdicts
from rollcall.operators.frames import create_literal_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    prose,
    with_clashing_columns,
    words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
)
RESULT_COLUMNS += ("n_removed_lines", "n_removed_words", "kept_text")


def make_docs_with_source(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, text string, source string")


def normalized(line):
    return " ".join(words(re.sub("[0-9]", " ", line.lower())))


def by_hand(rows, limits=QualityLimits()):
    texts_by_host = defaultdict(set)
    texts_by_host_line = defaultdict(set)
    for _, text, host in rows:
        texts_by_host[host].add(text or "")
        for line in filter(None, map(normalized, (text or "").split("\n"))):
            texts_by_host_line[host, line].add(text)
    for doc_id, text, host in rows:
        doc_words, lines = words(text), (text or "").split("\n")
        trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
        trigram_counts = Counter(trigrams)
        repeated_positions = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
        non_blank_lines = [line for line in lines if words(line)]
        max_doc_frequency = max(
            limits.max_line_documents, limits.max_line_share * len(texts_by_host[host])
        )
        retained_lines = [
            line
            for line in lines
            if len(texts_by_host_line[host, normalized(line)]) <= max_doc_frequency
        ]
        n_removed_words = len(doc_words) - len(words("\n".join(retained_lines)))
        base_failed = len(doc_words) < 50 or 2 * len(repeated_positions) > len(
            doc_words
        )
        text_metrics = (
            len(doc_words),
            len("".join(doc_words)),
            len(re.findall("[#*$%&|<>]", text or "")),
        )
        repetition_metrics = (
            len(non_blank_lines) - len(set(non_blank_lines)),
            len(repeated_positions),
        )
        filter_result = (
            base_failed,
            not base_failed and 2 * n_removed_words <= len(doc_words),
            len(lines) - len(retained_lines),
            n_removed_words,
        )
        yield doc_id, *text_metrics, *repetition_metrics, *filter_result, "\n".join(
            retained_lines
        )


def test_edge_case_and_random_rows_match_brute_force(spark, either_plan):
    rng = random.Random(1)
    limits = QualityLimits(max_line_documents=2, max_line_share=0.2)
    lines = [prose(seed, seed % 30, vocabulary=9) for seed in range(30)]
    lines += ["Page 1  # of 9", " PAGE 22\t# of 3\r", "42"]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 100_000, 60),
        *("\n".join(rng.choices(lines, k=7)) for _ in range(150)),
    ]
    rows = [
        (rng.choice([None, 1, index]), text, rng.choice([None, "a", "b"]))
        for index, text in enumerate(texts)
    ]
    rows += rows[-20:]
    result_df = apply_quality_rules(
        with_clashing_columns(make_docs_with_source(spark, rows), *RESULT_COLUMNS),
        limits=limits,
    )
    expected = list(by_hand(rows, limits))
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", *RESULT_COLUMNS), expected
    )
    assert {row[6:8] for row in expected} == {
        (True, False),
        (False, False),
        (False, True),
    }
    assert_other_columns_preserved(result_df)


def test_boilerplate_is_detected_per_host_and_duplicate_documents_count_once(spark):
    footer = prose(0, 60)
    rows = [
        (n_words, f"{prose(n_words, n_words)}\n{footer}", "busy")
        for n_words in range(57, 63)
    ]
    rows += [
        (100 + seed, f"{prose(seed, 5)}\n{footer}", "quiet") for seed in range(1, 6)
    ]
    rows += [(200 + index, prose(7, 50), "busy") for index in range(20)]
    result_df = apply_quality_rules(make_docs_with_source(spark, rows))
    assert collect_sorted_rows(
        result_df.where("NOT kept OR n_removed_lines > 0"),
        "doc_id",
        "kept",
        "kept_text",
    ) == [
        (n_words, n_words >= 60, prose(n_words, n_words)) for n_words in range(57, 63)
    ]


def test_boilerplate_on_large_host_must_exceed_one_percent_of_documents(spark):
    def make_text(seed):
        shared_lines = [
            line
            for line, doc_frequency in (
                ("in six", 6),
                ("in ten", 10),
                ("in eleven", 11),
            )
            if seed < doc_frequency
        ]
        return "\n".join([prose(seed, 50), *shared_lines])

    rows = [
        (seed, make_text(seed), host)
        for host, n_docs in (("large", 1000), ("small", 500))
        for seed in range(n_docs)
    ]
    result_df = apply_quality_rules(make_docs_with_source(spark, rows))
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", *RESULT_COLUMNS), list(by_hand(rows))
    )
    assert collect_sorted_rows(
        result_df.where("doc_id = 0"), "source", "kept_text"
    ) == [
        ("large", f"{prose(0, 50)}\nin six\nin ten"),
        ("small", prose(0, 50)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_docs_with_source(spark, [])).count() == 0


def test_generated_corpus_matches_brute_force_without_python_udfs(corpus, capsys):
    result_df = corpus.run(quality_verdicts)
    expected = by_hand(corpus.sql("SELECT doc_id, text, source FROM documents"))
    assert_same_rows(collect_sorted_rows(result_df), [row[:-1] for row in expected])
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
