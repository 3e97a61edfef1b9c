WITH words AS (
    SELECT review_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT review_id, regexp_extract_all(lower(description), '[\p{L}\p{N}_]{2,}') AS words FROM wine_reviews)
),
kept AS (
    SELECT *, lead(word) OVER (PARTITION BY review_id ORDER BY place) AS next_word
    FROM words WHERE word NOT IN (SELECT word FROM stop_words)
),
terms AS (
    SELECT review_id, word AS term, 1 AS n_words FROM kept
    UNION ALL
    SELECT review_id, word || ' ' || next_word, 2 FROM kept WHERE next_word IS NOT NULL
)
SELECT review_id, term, n_words, count(*) AS occurrences FROM terms GROUP BY ALL
