WITH pairs AS (
    SELECT line_no,
           coalesce(persona_country = country_norm, false)::INTEGER AS country_match,
           coalesce(persona_color = color_simple, false)::INTEGER AS color_match,
           coalesce(persona_price = price_level, false)::INTEGER AS price_match,
           coalesce(persona_abv = abv_level, false)::INTEGER AS abv_match
    FROM clean_shop_catalog, personas
),
tiers AS (
    SELECT line_no, country_match + color_match + price_match + abv_match AS n_matches, count(*) AS n_users
    FROM pairs GROUP BY ALL
)
SELECT *, n_matches / 4 AS similarity,
       (n_matches / 4 + 0.01) / sum(n_users * (n_matches / 4 + 0.01)) OVER (PARTITION BY line_no) AS weight
FROM tiers
