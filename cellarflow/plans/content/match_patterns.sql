SELECT *
FROM (VALUES (0), (1)) AS a(country_match), (VALUES (0), (1)) AS b(color_match),
     (VALUES (0), (1)) AS c(price_match), (VALUES (0), (1)) AS d(abv_match)
