SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, line_no)::INTEGER AS rank_no,
       line_no, wine_name, score AS recommend_score
FROM (
    SELECT user_id, line_no, wine_name,
           coalesce(persona_country = country_norm, false)::INTEGER AS country_match,
           coalesce(persona_color = color_simple, false)::INTEGER AS color_match,
           coalesce(persona_price = price_level, false)::INTEGER AS price_match,
           coalesce(persona_abv = abv_level, false)::INTEGER AS abv_match
    FROM clean_shop_catalog, personas
    WHERE wine_name IS NOT NULL
)
ANTI JOIN (SELECT user_id, item_id AS wine_name FROM wine_ratings) USING (user_id, wine_name)
JOIN pattern_scores USING (country_match, color_match, price_match, abv_match)
QUALIFY rank_no <= 10
