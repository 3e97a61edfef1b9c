-- Every document's counts and the default quality rules that it breaks, with a row per word and per line.
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts)
),
-- The commonest function words of English, German, French and Spanish.
function_words AS (
    SELECT unnest(regexp_extract_all('
        a and are as at be by for from have in is it not of on that the this to was with
        als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
        au avec dans de du en est et la le les par pas pour que qui sur un une
        al con del el es las lo los no para por se su una y', '\S+'))
),
word_counts AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
           count(*) FILTER (regexp_matches(word, '\pL')) AS n_lettered_words,
           count(*) FILTER (lower(word) IN (FROM function_words)) AS n_stop_words
    FROM texts LEFT JOIN words USING (doc_id) GROUP BY doc_id
),
line_counts AS (
    SELECT doc_id, count(line) AS n_lines, count(line) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦][\x20\x09-\x0D]')) AS n_bullet_lines,
           count(*) FILTER (regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*\z')) AS n_ellipsis_lines
    FROM (
        SELECT doc_id, CASE WHEN regexp_matches(piece, '[^\x20\x09-\x0D]') THEN piece END AS line
        FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS piece FROM texts)
    )
    GROUP BY doc_id
),
repeated_windows AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, place, list(word) OVER next_five AS five FROM words
        WINDOW next_five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    )
    WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
),
repeat_counts AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM texts
    LEFT JOIN (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM repeated_windows) USING (doc_id)
    GROUP BY doc_id
),
assessed AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 10 THEN 'length' END,
        CASE WHEN n_repeat_words > 0.2 * n_words THEN 'repeated_words' END,
        CASE WHEN n_words >= 30 AND word_chars NOT BETWEEN 3 * n_words AND 12 * n_words THEN 'word_length' END,
        CASE WHEN n_symbols > 0.25 * n_words THEN 'symbols' END,
        CASE WHEN n_words >= 30 AND n_lettered_words < 0.6 * n_words THEN 'letters' END,
        CASE WHEN n_words >= 50 AND n_stop_words < 0.03 * n_words THEN 'stop_words' END,
        CASE WHEN n_dup_lines > 0.5 * n_lines THEN 'repeated_lines' END,
        CASE WHEN n_words >= 50 AND n_bullet_lines > 0.9 * n_lines THEN 'bullet_lines' END,
        CASE WHEN n_words >= 50 AND n_ellipsis_lines > 0.3 * n_lines THEN 'unfinished_lines' END
    ) AS broken_rules
    FROM (SELECT doc_id, len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols FROM texts)
    JOIN word_counts USING (doc_id) JOIN line_counts USING (doc_id) JOIN repeat_counts USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR n_repeat_words > 0.2 * n_words AS base_failed, broken_rules = '' AS kept, broken_rules
FROM assessed
