"""Plain DuckDB SQL that the queries are tested against."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_CTE = r"""
worded AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
"""


def _windows(width: int) -> str:
    return f"""
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
        FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
        QUALIFY count(*) OVER ahead = {width}
    )
    """


REPEATED_PASSAGE_REMOVAL = f"""
WITH {_WORDS_CTE}, {_windows(50)},
repeats AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS joined
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(joined, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

QUALITY_COUNTS = rf"""
WITH {_WORDS_CTE}, {_windows(5)},
repeats AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeated AS (SELECT DISTINCT doc_id, unnest(range(place, place + 5)) AS place FROM repeats),
measured AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
           (SELECT count(*) FROM repeated WHERE repeated.doc_id = worded.doc_id) AS n_repeat_words
    FROM worded
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       len(words) < 10 OR 100 * n_repeat_words > 20 * len(words) AS base_failed
FROM measured
"""

_LOWERED_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAPS = f"""
WITH worded AS (SELECT doc_id, {_LOWERED_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_LOWERED_WORDS} AS words, least(len(words), 10) AS width FROM benchmark WHERE width > 0),
wanted AS (
    SELECT item_id, width, array_to_string(words[place : place + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items)
),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
),
windows AS (
    SELECT doc_id, place, width, array_to_string(words[1 : width], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT width FROM items)
),
hits AS (
    SELECT doc_id, count(DISTINCT covered) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT *, unnest(range(place, place + width)) AS covered FROM windows JOIN wanted USING (width, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
"""

FILTER_ORDER_AUDIT = f"""
WITH {_WORDS_CTE},
judged AS (
    SELECT doc_id, list_where(['A', 'B', 'C', 'D', 'E'], [
        len(words) < 200,
        100 * len(list_distinct(words)) < 50 * len(words),
        100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text),
        regexp_matches(text, '[#$%&*|]'),
        doc_id > min(doc_id) OVER (PARTITION BY text)
    ]) AS failed
    FROM worded
),
labelled AS (
    SELECT coalesce(source, '') AS part, failed, quality, toxic
    FROM judged JOIN documents USING (doc_id) LEFT JOIN labels USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT [a.x, b.x, c.x, d.x, e.x] AS filters, unnest(range(1, 6))::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e WHERE list_unique(filters) = 5
),
fates AS (
    SELECT *, list_contains(failed, filters[step]) AS fails, list_has_any(failed, filters[1 : step - 1]) AS gone
    FROM labelled, steps
)
SELECT part, array_to_string(filters, '') AS filter_order, step,
       count(*) FILTER (NOT fails AND NOT gone) AS kept, count(*) FILTER (fails AND NOT gone) AS removed,
       count(*) FILTER (fails AND gone) AS redundant, count(*) FILTER (fails AND len(failed) = 1) AS unique_fails,
       count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
       count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filters[step]))::BIGINT AS shapley
FROM fates GROUP BY part, filters, step
"""
