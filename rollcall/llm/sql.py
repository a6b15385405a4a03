"""Reference SQL for the queries whose results are implementation-independent."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _ascii_lower_sql(text_expr: str) -> str:
    return f"translate({text_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _tokenize_sql(table: str, text_expr: str, pattern: str) -> str:
    return f"SELECT * EXCLUDE (text), regexp_extract_all(ifnull({text_expr}, ''), {pattern}) AS words FROM {table}"


def _ngrams_sql(table: str, key: str, size: str) -> str:
    return f"""
        SELECT {key}, size, unnest(phrases) AS phrase, generate_subscripts(phrases, 1) AS start
        FROM (SELECT {key}, {size} AS size,
                     [array_to_string(words[i:i + {size} - 1], ' ')
                      FOR i IN range(1, len(words) - {size} + 2)] AS phrases
              FROM {table} WHERE len(words) > 0)
    """


BENCHMARK_OVERLAP = f"""
    WITH docs AS ({_tokenize_sql("documents", _ascii_lower_sql("text"), _ALPHANUMERIC_WORD_PATTERN)}),
         items AS ({_tokenize_sql("benchmark", _ascii_lower_sql("text"), _ALPHANUMERIC_WORD_PATTERN)}),
         known AS ({_ngrams_sql("items", "item_id", "least(13, len(words))")}),
         seen AS ({_ngrams_sql("docs, (SELECT DISTINCT size AS wanted FROM known)", "doc_id", "wanted")}),
         hits AS (SELECT doc_id, item_id::TEXT AS item, unnest(range(seen.start, seen.start + seen.size)) AS word
                  FROM seen JOIN known USING (phrase))
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(ifnull(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE docs AS ({_tokenize_sql("documents", _ascii_lower_sql("text"), _WORD_PATTERN)}),
         sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
                  FROM (SELECT DISTINCT doc_id, phrase FROM ({_ngrams_sql("docs", "doc_id", "least(5, len(words))")}))),
         links AS (SELECT a.doc_id AS here, b.doc_id AS there FROM sets a JOIN sets b USING (phrase)
                   GROUP BY a.doc_id, b.doc_id, a.size, b.size
                   HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
         reached AS (SELECT doc_id, doc_id AS here FROM documents
                     UNION SELECT doc_id, there FROM reached JOIN links USING (here))
    SELECT doc_id, (SELECT count(*) FROM sets WHERE sets.doc_id = reached.doc_id) AS n_shingles,
           min(here) AS component_id
    FROM reached
    GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
    WITH docs AS ({_tokenize_sql("documents", "text", _WORD_PATTERN)}),
         repeats AS (FROM ({_ngrams_sql("docs", "doc_id", "50")}) QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
         removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeats),
         placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
         kept AS (SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
                  FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, n_words - ifnull(n_kept, 0) AS n_removed,
           sha256(ifnull(rest, '')) AS kept_sha256
    FROM docs LEFT JOIN kept USING (doc_id)
"""

REPEATED_LINES = rf"""
    WITH docs AS (SELECT doc_id, string_split(ifnull(text, ''), chr(10)) AS lines FROM documents),
         lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM docs),
         keyed AS (SELECT *, regexp_replace({_ascii_lower_sql("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
                   FROM lines),
         judged AS (SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER alike >= 5
                              AND doc_id < max(doc_id) OVER alike AS dropped
                    FROM keyed WINDOW alike AS (PARTITION BY key))
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(ifnull(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged
    GROUP BY doc_id
"""
