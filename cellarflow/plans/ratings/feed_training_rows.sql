SELECT event_id, line_no, user_id, item_id, rating,
       coalesce(persona_country = country_norm, false)::INTEGER AS country_match,
       coalesce(persona_color = color_simple, false)::INTEGER AS color_match,
       coalesce(persona_price = price_level, false)::INTEGER AS price_match,
       coalesce(persona_abv = abv_level, false)::INTEGER AS abv_match
FROM attach_personas LEFT JOIN clean_shop_catalog ON wine_name = item_id
WHERE rating BETWEEN 1 AND 5
