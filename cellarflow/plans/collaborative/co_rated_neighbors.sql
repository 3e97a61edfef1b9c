WITH units AS (
    SELECT user_id, item_id, value / sqrt(sum(value * value) OVER (PARTITION BY item_id)) AS unit
    FROM (SELECT user_id, item_id, avg(rating) AS value FROM usable_ratings GROUP BY ALL)
),
pairs AS (
    SELECT a.item_id, b.item_id AS neighbor_id, sum(a.unit * b.unit) AS cosine, count(*) AS n_common
    FROM units a JOIN units b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY ALL HAVING n_common >= 2
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY round(cosine, 9) DESC, neighbor_id)::INTEGER AS rank_no,
       neighbor_id, cosine, n_common
FROM pairs
QUALIFY rank_no <= 10
