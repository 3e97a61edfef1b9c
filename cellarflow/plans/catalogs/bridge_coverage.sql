WITH spellings AS (
    SELECT variety, lower(regexp_replace(variety, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS spelling
    FROM (SELECT variety FROM wine_reviews UNION SELECT variety FROM build_variety_bridge)
)
SELECT r.variety, n_reviews,
       CASE WHEN b.variety = r.variety THEN 'matched' WHEN b.variety IS NULL THEN 'unseen'
            ELSE 'spelling' END AS status,
       b.variety AS bridge_variety, coalesce(n_listings, 0) AS n_listings
FROM (SELECT variety, spelling, count(*) AS n_reviews FROM wine_reviews JOIN spellings USING (variety) GROUP BY ALL) r
LEFT JOIN (SELECT * FROM build_variety_bridge JOIN spellings USING (variety)) b USING (spelling)
QUALIFY row_number() OVER (PARTITION BY r.variety ORDER BY b.variety <> r.variety, b.n_listings DESC, b.variety) = 1
