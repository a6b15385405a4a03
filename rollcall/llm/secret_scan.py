"""Detect credentials, using regular expressions for known formats and randomness tests for all others.

Every long token is tested for randomness. Tokens that fail are treated as ordinary text, and the rest are reported.
Rejection thresholds are set over the whole corpus by the Benjamini-Hochberg procedure, separately for each encoding
and length bucket. This bounds the expected fraction of real keys among the tokens classified as ordinary text.
The tests have more power on longer tokens, so the significance level halves each time the length doubles.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    inline,
    lit,
    transform,
    try_element_at,
)

from rollcall.llm.batches import apply_arrow_udf, to_utf8_bytes
from rollcall.llm.frames import text_or_empty
from rollcall.llm.randomness import infer_encoding, randomness_p_value
from rollcall.storage.scratch import materialize

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

# Patterns for credential assignments, cloud access key ids and hexadecimal keys.
_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_VALUE_LENGTH = 12
_KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}
_TOKEN = re.compile("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
_MIN_TESTED_TOKEN_LENGTH = 20

# P-values are rounded up into log-scale bins (steps) to bound the size of their histogram.
_STEPS_PER_DECADE = 20
_MIN_P_VALUE = 1e-15

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, value_start: long,"
    " encoding: string, doublings: long, step: long>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
    }
    | {"encoding": pa.string(), "doublings": pa.int64(), "step": pa.int64()}
)


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.02) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of ``kind``, ``start``, ``end`` and ``value_start`` sorted by start.

    Offsets are zero-based code point positions, and ``end`` is exclusive. A span covers the full match. Only the
    secret value, from ``value_start`` to ``end``, needs to be redacted. The kinds are:

    * ``assign``: a password, secret, token or API key name and its assigned value of 12 or more characters.
    * ``access``: ``AKIA`` followed by 14 or more uppercase letters and digits.
    * ``hex``: 16 or more lowercase hexadecimal digits.
    * ``random``: a token of 20 or more characters that passes the randomness tests and is not covered by other spans.

    Null text yields no secrets. Every row gets a result, including duplicates and rows with a null id.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _scan_text(text.decode(errors="replace"))
                for text in to_utf8_bytes(texts)
            ],
            pa.list_(_FINDING_ARROW_TYPE),
        )

    scanned = materialize(
        docs.select(
            "doc_id",
            apply_arrow_udf(scan, _FINDINGS_SCHEMA, text_or_empty()).alias("findings"),
        )
    )
    thresholds = _compute_fdr_thresholds(scanned, false_discovery_rate)
    threshold_map = create_map(
        *(lit(x) for entry in thresholds.items() for x in entry)
    ).cast("map<string, long>")

    def is_secret(finding: Column) -> Column:
        threshold = try_element_at(
            threshold_map, concat_ws(":", finding["encoding"], finding["doublings"])
        )
        return threshold.isNull() | (finding["step"] < threshold)

    secrets = transform(
        F.filter("findings", is_secret),
        lambda s: s.dropFields("encoding", "doublings", "step"),
    )
    return scanned.select("doc_id", secrets.alias("secrets"))


def _find_pattern_spans(
    text: str, tokens: list[re.Match]
) -> Iterator[tuple[str, int, int, int]]:
    """Yield ``(kind, start, end, value_start)`` for each pattern match."""
    for match in _ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH:
            yield "assign", *match.span(), match.start(2)
    for kind, pattern in _KEY_PATTERNS.items():
        for token in tokens:
            yield from (
                (kind, *match.span(), match.start())
                for match in pattern.finditer(text, *token.span())
            )


def _scan_text(text: str) -> list[dict]:
    """Return the pattern matches, plus the remaining long tokens with their randomness test results."""
    tokens = list(_TOKEN.finditer(text))
    findings = []
    uncovered = bytearray(b"\x01") * len(text)
    for kind, start, end, value_start in _find_pattern_spans(text, tokens):
        findings.append(
            {"kind": kind, "start": start, "end": end, "value_start": value_start}
        )
        uncovered[start:end] = bytes(end - start)
    for token in tokens:
        start, end = token.span()
        if (
            end - start >= _MIN_TESTED_TOKEN_LENGTH
            and any(uncovered[start:end])
            and (encoding := infer_encoding(token[0]))
        ):
            step = int(
                -log10(max(randomness_p_value(token[0], encoding), _MIN_P_VALUE))
                * _STEPS_PER_DECADE
            )
            length_bucket = ((end - start) // _MIN_TESTED_TOKEN_LENGTH).bit_length() - 1
            span = {
                "kind": RANDOM_KIND,
                "start": start,
                "end": end,
                "value_start": start,
            }
            findings.append(
                span | {"encoding": encoding, "doublings": length_bucket, "step": step}
            )
    return sorted(findings, key=lambda finding: finding["start"])


def _compute_fdr_thresholds(scanned: DataFrame, fdr: float) -> dict[str, int]:
    """Return the lowest step at which randomness is rejected, for each ``encoding:doublings`` with any rejections."""
    tested = scanned.select(inline("findings")).filter(col("kind") == RANDOM_KIND)
    histograms: dict[tuple[str, int], dict[int, int]] = defaultdict(dict)
    for encoding, length_bucket, step, count in (
        tested.groupBy("encoding", "doublings", "step").count().collect()
    ):
        histograms[encoding, length_bucket][step] = count
    thresholds = {}
    for (encoding, length_bucket), histogram in histograms.items():
        rank, total = 0, sum(histogram.values())
        for step in sorted(histogram, reverse=True):
            rank += histogram[step]
            if (
                10 ** (-step / _STEPS_PER_DECADE)
                <= fdr / 2**length_bucket * rank / total
            ):
                thresholds[f"{encoding}:{length_bucket}"] = step
    return thresholds
