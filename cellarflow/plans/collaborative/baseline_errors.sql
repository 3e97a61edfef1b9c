WITH predictions AS (
    SELECT rating, [global_mean, coalesce(user_mean, global_mean), coalesce(item_mean, global_mean), biases] AS guesses
    FROM feed_bias_predictions
    LEFT JOIN (SELECT user_id, avg(rating) AS user_mean FROM usable_ratings GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT item_id, avg(rating) AS item_mean FROM usable_ratings GROUP BY ALL) USING (item_id)
)
SELECT predictor, count(rating) AS n_events, sqrt(avg(pow(guesses[place] - rating, 2))) AS rmse,
       avg(abs(guesses[place] - rating)) AS mae
FROM (VALUES (1, 'global_mean'), (2, 'user_mean'), (3, 'item_mean'), (4, 'biases')) AS p(place, predictor)
LEFT JOIN predictions ON true
GROUP BY predictor
