-- Odd steps set the wine biases from the user biases, and even steps the reverse.
WITH RECURSIVE errors AS (
    SELECT user_id, item_id, rating - avg(rating) OVER () AS error FROM usable_ratings
),
links AS (
    SELECT 'user' AS kind, user_id AS entity_id, 'item' AS next_kind, item_id AS next_id, error, 10 AS damping
    FROM errors
    UNION ALL
    SELECT 'item', item_id, 'user', user_id, error, 15 FROM errors
),
steps AS (
    SELECT 0 AS step, 'user' AS kind, user_id AS entity_id, count(*) AS n_rows, 0::DOUBLE AS bias
    FROM errors GROUP BY user_id
    UNION ALL
    SELECT step + 1, next_kind, next_id, count(*), sum(error - bias) / (count(*) + damping)
    FROM steps JOIN links USING (kind, entity_id)
    WHERE step < 20
    GROUP BY step, next_kind, next_id, damping
)
SELECT kind, entity_id, n_rows, bias FROM steps WHERE step >= 19
UNION ALL
SELECT 'global', 'all', count(*), avg(rating) FROM usable_ratings HAVING count(*) > 0
