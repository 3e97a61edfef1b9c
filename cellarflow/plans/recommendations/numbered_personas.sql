SELECT *, dense_rank() OVER (ORDER BY persona_country, persona_color, persona_price, persona_abv) AS persona
FROM first_user_personas
