-- The Mann-Whitney statistic, from mid-ranks.
WITH scored AS (
    SELECT t.rating >= 4 AS liked, unnest(['matches', 'pattern', 'biases']) AS scorer,
           round(unnest([country_match + color_match + price_match + abv_match, score, biases]), 9) AS value
    FROM feed_training_rows t
    JOIN pattern_scores USING (country_match, color_match, price_match, abv_match)
    JOIN feed_bias_predictions USING (event_id)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY scorer ORDER BY value NULLS FIRST)
              + (count(*) OVER (PARTITION BY scorer, value) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT scorer, count(*) FILTER (liked) AS n_liked, count(*) FILTER (NOT liked) AS n_other,
       (sum(mid_rank) FILTER (liked) - n_liked * (n_liked + 1) / 2) / nullif(n_liked * n_other, 0) AS auc
FROM (VALUES ('matches'), ('pattern'), ('biases')) AS s(scorer) LEFT JOIN ranked USING (scorer)
GROUP BY scorer
