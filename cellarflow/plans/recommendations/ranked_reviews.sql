-- Every review for every persona that some user has, best first.
SELECT *, row_number() OVER (PARTITION BY persona ORDER BY round(score, 9) DESC, review_id)::INTEGER AS rank_no
FROM (
    SELECT persona, n_users, review_id,
           coalesce(persona_country = country_norm, false)::INTEGER AS country_match,
           coalesce(persona_color = color_simple, false)::INTEGER AS color_match,
           coalesce(persona_price = price_level, false)::INTEGER AS price_match,
           coalesce(persona_abv = abv_level, false)::INTEGER AS abv_match
    FROM align_review_catalog,
         (SELECT persona, COLUMNS('persona_.*'), count(*) AS n_users FROM numbered_personas GROUP BY ALL)
)
JOIN (SELECT COLUMNS('_match'), score FROM pattern_scores) USING (country_match, color_match, price_match, abv_match)
