WITH edits AS (SELECT DISTINCT change_id, review_id, description FROM review_changes WHERE NOT withdrawn),
words AS (
    SELECT change_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT change_id, regexp_extract_all(lower(description), '[\p{L}\p{N}_]{2,}') AS words FROM edits)
),
kept AS (
    SELECT *, lead(word) OVER (PARTITION BY change_id ORDER BY place) AS next_word
    FROM words WHERE word NOT IN (SELECT word FROM stop_words)
),
terms AS (
    SELECT change_id, word AS term, 1 AS n_words FROM kept
    UNION ALL
    SELECT change_id, word || ' ' || next_word, 2 FROM kept WHERE next_word IS NOT NULL
)
SELECT change_id, review_id, term_id, weight / sqrt(sum(weight * weight) OVER (PARTITION BY change_id)) AS tfidf
FROM (SELECT change_id, term_id, sum(idf) AS weight FROM terms JOIN tfidf_vocabulary USING (term) GROUP BY ALL)
JOIN edits USING (change_id)
