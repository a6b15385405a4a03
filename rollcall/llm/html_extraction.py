"""Extract the main text of web pages using line-based text density.

With the markup stripped, a page is a sequence of lines, with blank lines inserted between layout regions. Text length
summed over a sliding window of lines rises sharply where the article begins and drops to zero where it ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, struct

from rollcall.llm.batches import apply_arrow_udf, to_utf8_bytes
from rollcall.llm.frames import text_or_empty, with_struct_fields
from rollcall.llm.html_lines import Line, extract_text_lines

_BLANK_LINE = Line("", 0, 0, "")
# Text under the headline only needs to reach this fraction of the density threshold.
_HEADLINE_DISCOUNT = 0.25
# An <article> element is a strong signal but may only be a teaser, so text outside it is down-weighted, not dropped.
_OFF_ARTICLE_WEIGHT = 0.1


def extract_main_text(
    pages: DataFrame, window: int = 3, surge_share: float = 0.6
) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its length in code points) to a DataFrame with an ``html`` column.

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms, scripts and reader
    comments. Character references are decoded, whitespace within a block is collapsed, and blocks are joined by
    an empty line. Density is measured over ``window`` lines, and ``surge_share`` sets the content threshold as a
    fraction of the page's peak density.

    Null pages and pages without content yield an empty string. Malformed markup is parsed on a best-effort basis.
    Each row is processed independently, regardless of its other columns, and no shuffle is needed.
    """
    if window < 1:
        raise ValueError("a window has at least one line")

    def extract_batch(batch: pa.Array) -> pa.Array:
        decoded = (
            html_bytes.decode(errors="replace") for html_bytes in to_utf8_bytes(batch)
        )
        return pa.array(
            [extract_page_text(html, window, surge_share) for html in decoded],
            pa.string(),
        )

    extracted = with_struct_fields(
        pages,
        struct(
            apply_arrow_udf(extract_batch, "string", text_or_empty("html")).alias(
                "text"
            )
        ),
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, window: int, surge_share: float) -> str:
    """Return the text of every layout region in which at least one span of lines reaches the density threshold."""
    spans = _weight_regions(
        list(
            _find_dense_regions(
                _strip_comment_section(extract_text_lines(html)), window
            )
        )
    )
    threshold = surge_share * max((density for density, _ in spans), default=0)
    regions = {
        lines[0].region
        for density, lines in spans
        if density
        >= threshold
        * (
            _HEADLINE_DISCOUNT
            if _has_headline(lines) and not lines[0].off_article
            else 1
        )
    }
    candidate_lines = [line for _, lines in spans for line in lines]
    content_lines = [line for line in candidate_lines if line.region in regions]
    if not any(line.is_headline for line in content_lines):
        # The headline is often in its own container, immediately before the body text.
        preceding_lines = list(
            takewhile(lambda line: line.region not in regions, candidate_lines)
        )
        content_lines[:0] = [line for line in preceding_lines[-1:] if line.is_headline]
    return "\n\n".join(line.text for line in content_lines)


def _has_headline(lines: list[Line]) -> bool:
    return any(line.is_headline for line in lines[:-1])


def _weight_regions(
    spans: list[tuple[int, list[Line]]],
) -> list[tuple[float, list[Line]]]:
    """Down-weight spans outside ``<article>``, except those with a headline when the article has none."""
    article_has_headline = any(
        line.is_headline and not line.off_article
        for _, lines in spans
        for line in lines
    )

    def get_weight(lines: list[Line]) -> float:
        return (
            _OFF_ARTICLE_WEIGHT
            if lines[0].off_article
            and (article_has_headline or not _has_headline(lines))
            else 1
        )

    return [(density * get_weight(lines), lines) for density, lines in spans]


def _strip_comment_section(lines: list[Line]) -> list[Line]:
    """Truncate at a comment section heading, unless the article's layout region continues after it."""
    last_article_index = max(
        (index for index, line in enumerate(lines) if not line.off_article), default=0
    )
    for index, (prev_line, heading, next_line) in enumerate(
        zip(lines, lines[1:], lines[2:]), 1
    ):
        if heading.off_article and index < last_article_index:
            continue
        if heading.announces_comments and next_line.region != prev_line.region:
            return lines[:index]
    return lines


def _find_dense_regions(
    lines: list[Line], window: int
) -> Iterator[tuple[int, list[Line]]]:
    """Yield the peak window sum and the lines for each contiguous run of nonzero window sums."""
    padded_lines: list[Line] = []
    for _, region_lines in groupby(lines, lambda line: line.region):
        padded_lines += [*[_BLANK_LINE] * window, *region_lines]
    prefix_sums = [
        0,
        *accumulate(line.weight for line in padded_lines + [_BLANK_LINE] * window),
    ]
    window_sums = [
        prefix_sums[start + window] - prefix_sums[start]
        for start in range(len(padded_lines))
    ]
    for has_text, run in groupby(
        range(len(window_sums)), lambda start: window_sums[start] > 0
    ):
        if has_text:
            starts = list(run)
            # In the first nonzero window, only the last line contains text.
            yield max(window_sums[start] for start in starts), padded_lines[
                starts[0] + window - 1 : starts[-1] + 1
            ]
