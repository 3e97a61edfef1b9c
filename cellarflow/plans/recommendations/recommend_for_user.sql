SELECT user_id, rank_no, review_id, title, variety, country_norm, price, points, recommend_score,
       color_simple, price_level
FROM listed_reviews
WHERE user_id = 'user_20'
