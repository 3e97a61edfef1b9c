SELECT kinds.*, review_id,
       coalesce(persona_country = country_norm, false)::INTEGER AS country_match,
       coalesce(persona_color = color_simple, false)::INTEGER AS color_match,
       coalesce(persona_price = price_level, false)::INTEGER AS price_match,
       coalesce(persona_abv = abv_level, false)::INTEGER AS abv_match,
       CASE WHEN review_id IS NOT NULL THEN country_match + color_match + price_match + abv_match END AS n_matches
FROM (SELECT persona_country, persona_color, persona_price, persona_abv, count(*) AS n_users FROM personas GROUP BY ALL) kinds
LEFT JOIN align_review_catalog ON true
