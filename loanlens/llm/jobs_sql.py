"""DuckDB queries for the corpus job output columns that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

TEXT_MEASURES = rf"""
    WITH split AS (
        SELECT doc_id, {_WORDS} AS words,
               len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
               list_filter(string_split(coalesce(text, ''), chr(10)),
                           lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS a, unnest(range(len(words))) AS place FROM split),
    windows AS (
        SELECT *, lead(a) OVER in_text AS b, lead(a, 2) OVER in_text AS c
        FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)),
    repeats AS (
        SELECT doc_id, place FROM windows WHERE c IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n FROM repeats, range(3) steps(step)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)
"""

ADD_ONE_UNIGRAM_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
               translate(unnest(list_append({_WORDS}, ' end')),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
        FROM documents),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
           sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY doc_id, held_out, n
"""
