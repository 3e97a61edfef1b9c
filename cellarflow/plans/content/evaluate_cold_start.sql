WITH folds AS (SELECT fold_no::INTEGER AS fold_no FROM range(5) AS numbers(fold_no)),
sources AS (SELECT unnest(['listed', 'bridged', 'default']) AS attribute_source),
dealt AS (
    SELECT *, CASE WHEN wine_name IS NOT NULL THEN (min(line_no) OVER (PARTITION BY wine_name) % 5 + 5) % 5 END AS own
    FROM clean_shop_catalog
),
bridges AS (
    SELECT fold_no, variety, first(color_simple ORDER BY n_color DESC, color_simple) AS lent_color,
           first(abv_level ORDER BY n_level DESC, abv_level) AS lent_level
    FROM (
        SELECT *, count(*) OVER (PARTITION BY fold_no, variety, color_simple) AS n_color,
               count(*) OVER (PARTITION BY fold_no, variety, abv_level) AS n_level
        FROM dealt JOIN folds ON own IS DISTINCT FROM fold_no
    )
    GROUP BY ALL
),
examples AS (
    SELECT t.*, own, [country_match, color_match, price_match, abv_match] AS pattern
    FROM flagged_training_table t LEFT JOIN dealt USING (line_no)
    WHERE rating BETWEEN 1 AND 5
),
weights AS (
    SELECT fold_no, pattern, rating, count(*) / sum(count(*)) OVER (PARTITION BY fold_no, rating) AS weight
    FROM examples JOIN folds ON own IS DISTINCT FROM fold_no
    GROUP BY fold_no, pattern, rating
),
seen AS (SELECT fold_no, pattern, sum(weight * (rating >= 4)::INTEGER) / sum(weight) AS score FROM weights GROUP BY ALL),
unseen AS (
    SELECT fold_no, count(DISTINCT rating) FILTER (rating >= 4) / count(DISTINCT rating) AS fallback
    FROM weights
    GROUP BY ALL
),
held_out AS (
    SELECT own AS fold_no, attribute_source, rating >= 4 AS liked,
           CASE attribute_source WHEN 'listed' THEN color_simple WHEN 'bridged' THEN lent_color END AS color,
           CASE attribute_source WHEN 'listed' THEN abv_level WHEN 'bridged' THEN lent_level END AS level,
           [country_match, coalesce(persona_color = coalesce(color, 'Other'), false)::INTEGER,
            price_match, coalesce(persona_abv = coalesce(level, 'medium'), false)::INTEGER] AS pattern
    FROM examples e LEFT JOIN bridges b ON b.fold_no = own AND b.variety = e.variety, sources
    WHERE own IS NOT NULL
),
scored AS (
    SELECT *, round(coalesce(score, fallback, 0), 9) AS value
    FROM held_out LEFT JOIN seen USING (fold_no, pattern) LEFT JOIN unseen USING (fold_no)
),
-- The Mann-Whitney statistic, from mid-ranks.
ranked AS (
    SELECT *, rank() OVER (PARTITION BY fold_no, attribute_source ORDER BY value)
              + (count(*) OVER (PARTITION BY fold_no, attribute_source, value) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT fold_no, attribute_source, count(*) FILTER (liked) AS n_liked, count(*) FILTER (NOT liked) AS n_other,
       (sum(mid_rank) FILTER (liked) - n_liked * (n_liked + 1) / 2) / nullif(n_liked * n_other, 0) AS auc
FROM (SELECT * FROM folds, sources) LEFT JOIN ranked USING (fold_no, attribute_source)
GROUP BY fold_no, attribute_source
