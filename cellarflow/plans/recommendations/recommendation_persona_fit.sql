SELECT user_id, count(*) AS n_recs,
       sum(country_match)::BIGINT AS country_hits, sum(color_match)::BIGINT AS color_hits,
       sum(price_match)::BIGINT AS price_hits, sum(abv_match)::BIGINT AS abv_hits,
       count(DISTINCT variety) AS n_varieties, count(DISTINCT title) AS n_titles, avg(score) AS mean_score
FROM listed_reviews
GROUP BY user_id
