WITH usual AS (
    SELECT country_match, color_match, price_match, abv_match, first(rating ORDER BY n DESC, rating) AS plain
    FROM (SELECT country_match, color_match, price_match, abv_match, rating, count(*) AS n
          FROM training_match_flags GROUP BY ALL)
    GROUP BY ALL
),
overall AS (SELECT rating AS fallback FROM training_match_flags GROUP BY rating ORDER BY count(*) DESC, rating LIMIT 1),
guesses AS (
    SELECT rating, unnest(['balanced', 'plain']) AS weighting,
           unnest([predicted_rating, coalesce(plain, fallback)]) AS guess
    FROM feed_training_rows
    JOIN pattern_scores USING (country_match, color_match, price_match, abv_match)
    LEFT JOIN usual USING (country_match, color_match, price_match, abv_match), overall
),
classes AS (
    SELECT weighting, class, count(*) FILTER (rating = class) AS support,
           count(*) FILTER (rating = class AND guess = class) AS correct,
           coalesce(correct / nullif(count(*) FILTER (guess = class), 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM guesses JOIN (SELECT DISTINCT weighting, unnest([rating, guess]) AS class FROM guesses) USING (weighting)
    GROUP BY weighting, class
)
SELECT weighting, class::VARCHAR AS label, p AS precision_score, r AS recall_score, f AS f1_score, support FROM classes
UNION ALL
SELECT weighting, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY weighting
UNION ALL
SELECT weighting, 'weighted', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY weighting
UNION ALL
SELECT weighting, 'accuracy', sum(correct) / sum(support) AS share, share, share, sum(support)::BIGINT
FROM classes GROUP BY weighting
