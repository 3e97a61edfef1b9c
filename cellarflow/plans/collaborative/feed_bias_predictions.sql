SELECT event_id, user_id, item_id, rating, g.bias AS global_mean,
       CASE WHEN g.bias IS NOT NULL
            THEN least(greatest(g.bias + coalesce(u.bias, 0) + coalesce(i.bias, 0), 1), 5) END AS biases
FROM (SELECT DISTINCT * FROM rating_feed WHERE rating BETWEEN 1 AND 5)
LEFT JOIN rating_biases g ON g.kind = 'global'
LEFT JOIN rating_biases u ON u.kind = 'user' AND u.entity_id = user_id
LEFT JOIN rating_biases i ON i.kind = 'item' AND i.entity_id = item_id
