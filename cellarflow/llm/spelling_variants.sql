-- Every longer word with its usual form. Near words are found by deleting each letter in turn, without signatures.
WITH RECURSIVE words AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]{7,}')) AS run FROM documents)
    GROUP BY word HAVING n >= 2
),
shortened AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
),
deletions AS (SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)),
pairs(word, near) AS (
    SELECT a.word, b.word FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM deletions
    UNION SELECT rest, word FROM deletions
),
neighbors AS (
    SELECT p.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS best, max(n) AS best_n
    FROM pairs p JOIN words w ON w.word = p.near GROUP BY p.word
),
formed AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           CASE WHEN best_n >= 10 * n THEN best END AS form, CASE WHEN best_n >= 10 * n THEN best_n END AS form_n
    FROM words LEFT JOIN neighbors USING (word)
),
roots(word, root) AS (
    SELECT word, word FROM formed WHERE form IS NULL
    UNION ALL SELECT f.word, r.root FROM formed f JOIN roots r ON r.word = f.form
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN roots USING (word)
