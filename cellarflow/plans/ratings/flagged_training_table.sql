SELECT *,
       coalesce(persona_country = country_norm, false)::INTEGER AS country_match,
       coalesce(persona_color = color_simple, false)::INTEGER AS color_match,
       coalesce(persona_price = price_level, false)::INTEGER AS price_match,
       coalesce(persona_abv = abv_level, false)::INTEGER AS abv_match,
       country_match + color_match + price_match + abv_match AS n_matches
FROM build_training_table
