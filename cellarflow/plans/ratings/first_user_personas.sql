SELECT r.user_id, persona_country, persona_color, persona_price, persona_abv, first_rating_no, n_rows, n_personas
FROM wine_ratings r
JOIN (
    SELECT min(rating_no) AS first_rating_no, count(*) AS n_rows,
           count(DISTINCT (persona_country, persona_color, persona_price, persona_abv)) AS n_personas
    FROM wine_ratings GROUP BY user_id
) ON rating_no = first_rating_no
