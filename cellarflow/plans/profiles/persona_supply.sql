SELECT persona_country, persona_color, persona_price, persona_abv, n_users,
       count(*) FILTER (n_matches = 0) AS reviews_0,
       count(*) FILTER (n_matches = 1) AS reviews_1,
       count(*) FILTER (n_matches = 2) AS reviews_2,
       count(*) FILTER (n_matches = 3) AS reviews_3,
       count(*) FILTER (n_matches = 4) AS reviews_4
FROM persona_kind_matches
GROUP BY ALL
