"""DuckDB queries for the parts of the corpus job results that can be expressed in SQL."""

from feedlens.llm.corpus import WORD_PATTERN

_WORDS = f"regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')"

TEXT_COUNTS = rf"""
    WITH parts AS (
        SELECT doc_id, coalesce(text, '') AS body, {_WORDS} AS words,
            [one FOR one IN string_split(body, chr(10)) IF regexp_matches(one, '{WORD_PATTERN}')] AS lines
        FROM documents
    ),
    windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
            unnest(list_transform(range(1, len(words) - 3), lambda i: words[i:i + 4])) AS five
        FROM parts
    ),
    repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT word) AS n
        FROM (SELECT doc_id, start + unnest(range(5)) AS word FROM repeated) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM parts LEFT JOIN covered USING (doc_id)
"""

DOCUMENT_AND_SOURCE_SIZES = f"""
    SELECT doc_id, len({_WORDS}) AS size,
        (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
    FROM documents
"""
