WITH listed AS (
    SELECT line_no, variety, 'color_simple' AS attribute, color_simple AS actual, 'Other' AS fallback
    FROM clean_shop_catalog
    UNION ALL
    SELECT line_no, variety, 'abv_level', abv_level, 'medium' FROM clean_shop_catalog
),
votes AS (SELECT variety, attribute, actual AS choice, count(*) AS n FROM listed GROUP BY ALL),
guesses AS (
    SELECT line_no, attribute, actual,
           coalesce(first(choice ORDER BY n_others DESC, choice) FILTER (n_others > 0), min(fallback)) AS predicted
    FROM (SELECT *, n - (choice = actual)::INTEGER AS n_others FROM listed LEFT JOIN votes USING (variety, attribute))
    GROUP BY ALL
)
SELECT attribute, actual, predicted, count(*) AS n_listings FROM guesses GROUP BY ALL
