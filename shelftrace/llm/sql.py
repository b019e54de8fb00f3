"""Straightforward DuckDB reference implementations of two of the corpus queries."""

_WORDS = r"""
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS MATERIALIZED (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)"""

REPEATED_PASSAGES = f"""
WITH {_WORDS},
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 50 AS is_whole
    FROM words WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT row_no, place, word, coalesce(is_whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id, false) AS seen
    FROM windows),
covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged),
totals AS (
    SELECT row_no, count(*) FILTER (removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM covered GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN totals USING (row_no)
"""

QUALITY_VERDICTS = rf"""
WITH {_WORDS},
trigrams AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS trigram
    FROM words WINDOW onward AS (PARTITION BY row_no ORDER BY place)),
repeated AS (
    SELECT row_no, place FROM trigrams QUALIFY count(trigram) OVER (PARTITION BY row_no, trigram) > 1),
repeats AS (
    SELECT row_no, count(DISTINCT covered) AS n_covered
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS covered FROM repeated) GROUP BY row_no),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           len(regexp_extract_all(text, '\p{{Lu}}')) AS n_capitals,
           len(regexp_extract_all(text, '[^\pL\pM\x20\x09-\x0D]')) AS n_non_letters
    FROM texts LEFT JOIN repeats USING (row_no)),
counted AS (SELECT *, len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines FROM measured),
judged AS (
    SELECT *, (if(n_words < 50, 1, 0) + if(2 * n_repeat_words > n_words, 2, 0) + if(10 * n_symbols > n_words, 4, 0)
        + if(2 * n_dup_lines > n_lines, 8, 0) + if(word_chars < 2 * n_words, 16, 0)
        + if(word_chars > 15 * n_words, 32, 0) + if(4 * n_capitals > word_chars, 64, 0)
        + if(5 * n_non_letters > 2 * word_chars, 128, 0) + if(5 * n_repeat_words > n_words, 256, 0)
        + if(5 * n_dup_lines > n_lines, 512, 0))::BIGINT AS failed_bits
    FROM counted)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failed_bits & 3 <> 0 AS base_failed, failed_bits & 255 = 0 AS kept, failed_bits, 2 AS policy_version
FROM judged
"""
