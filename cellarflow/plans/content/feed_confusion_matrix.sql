WITH guesses AS (
    SELECT event_id, rating, predicted_rating
    FROM feed_training_rows JOIN pattern_scores USING (country_match, color_match, price_match, abv_match)
    WHERE predicted_rating IS NOT NULL
),
classes AS (SELECT DISTINCT unnest([rating, predicted_rating]) AS class FROM guesses)
SELECT rating, predicted_rating, count(event_id) AS n_rows,
       coalesce(count(event_id) / nullif(sum(count(event_id)) OVER (PARTITION BY rating), 0), 0) AS share
FROM (SELECT a.class AS rating, b.class AS predicted_rating FROM classes a, classes b)
LEFT JOIN guesses USING (rating, predicted_rating)
GROUP BY rating, predicted_rating
