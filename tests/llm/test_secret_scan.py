"""Tests for secret scanning. All keys and passwords are synthetic and grant no access."""

import random
import re
from hashlib import sha256

import pytest

from rollcall.llm.queries import secret_spans
from rollcall.llm.randomness import (
    ENCODINGS,
    chi_squared_tail,
    infer_encoding,
    randomness_p_value,
)
from rollcall.llm.secret_scan import scan_secrets
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support.compare import collect_sorted_rows

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
ORDINARY_TOKENS = [
    "internationalizations",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "usr/local/share/applications/defaults",
    "a-rather-long-slug-of-a-blog-post",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "Xy9Xy9Xy9Xy9Xy9Xy9Xy9Xy9Xy9Xy9",
]


def find_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_random_keys(encoding, length, count):
    rng = random.Random(length)
    return [
        "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))
        for _ in range(count)
    ]


def scan_spans_by_doc_id(docs_df):
    return {
        row.doc_id: [secret[:3] for secret in row.secrets]
        for row in scan_secrets(docs_df).collect()
    }


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "Q7" * 4,
        "0a" * 4,
        "é😀",
        ".",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(400)),
    ]
    texts += [
        "token: secret: abcdefghijklmnop",
        prose(1, 200_000) + " passwd='hunter2hunter2'",
    ]
    spans_by_doc_id = scan_spans_by_doc_id(
        with_clashing_columns(documents(spark, enumerate(texts)), "secrets", "findings")
    )
    expected = [find_pattern_spans(text) for text in texts]
    assert [
        [span for span in spans_by_doc_id[doc_id] if span[0] != "random"]
        for doc_id in range(len(texts))
    ] == expected
    assert {span[0] for spans in expected for span in spans} == set(PATTERNS)


def test_span_covers_full_match_and_includes_value_offset(spark):
    text = "é API_KEY = 'opens-nothing-at-all' and 0123456789abcdef"
    secrets = scan_secrets(documents(spark, [(1, text)])).first().secrets
    assert [
        (text[secret.start : secret.end], text[secret.value_start : secret.end])
        for secret in secrets
    ] == [
        ("API_KEY = 'opens-nothing-at-all", "opens-nothing-at-all"),
        ("0123456789abcdef", "0123456789abcdef"),
    ]


def test_detects_random_keys_and_ignores_ordinary_long_tokens(spark):
    keys = [
        key
        for encoding in ENCODINGS.keys() - {"hex"}
        for length in (24, 40, 90)
        for key in generate_random_keys(encoding, length, 30)
    ]
    spans_by_doc_id = scan_spans_by_doc_id(
        documents(
            spark, enumerate(f"é {token}, é" for token in keys + ORDINARY_TOKENS * 50)
        )
    )
    detected = [
        ("random", 2, 2 + len(key)) in spans_by_doc_id[doc_id]
        for doc_id, key in enumerate(keys)
    ]
    assert sum(detected) >= 0.97 * len(keys)
    assert not any(
        spans_by_doc_id[doc_id] for doc_id in range(len(keys), len(spans_by_doc_id))
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs_df = documents(spark, [(None, "0" * 16), (1, None), (1, None)])
    assert collect_sorted_rows(
        scan_secrets(docs_df).selectExpr("doc_id", "size(secrets)")
    ) == [(None, 1), (1, 0), (1, 0)]
    assert scan_secrets(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_key_rejection_rate_respects_significance_level(encoding):
    p_values = [
        randomness_p_value(key, encoding)
        for key in generate_random_keys(encoding, 40, 2000)
    ]
    assert sum(p < 0.05 for p in p_values) < 0.07 * len(p_values)
    assert infer_encoding("".join(ENCODINGS[encoding])) == encoding


@pytest.mark.parametrize(
    ("statistic", "degrees"), [(3.841, 1), (5.991, 2), (24.996, 15), (82.529, 63)]
)
def test_chi_squared_tail_matches_known_critical_values(statistic, degrees):
    assert chi_squared_tail(statistic, degrees) == pytest.approx(0.05, abs=0.003)


def test_secret_spans_lists_and_hashes_spans_in_generated_corpus(corpus):
    results = {row.doc_id: row for row in corpus.run(secret_spans).collect()}
    for doc_id, text in corpus.sql("SELECT doc_id, text FROM documents"):
        spans, result = find_pattern_spans(text), results[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            result.base_sha256
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [result[f"n_{kind}"] for kind in PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert set(serialized_spans) <= set(result.spans.split(","))
    assert sum(result.n_random for result in results.values()) < len(results) / 100
