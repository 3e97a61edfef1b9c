WITH checked AS (
    SELECT line_no,
           len(fields) < 9 AS too_few_fields,
           len(fields) > 9 AS too_many_fields,
           wine_name IS NULL AS no_name,
           (price > 0) IS NOT TRUE AS bad_price,
           (avg_rating BETWEEN 0 AND 5) IS NOT TRUE AS bad_rating,
           (abv >= 5) IS NOT TRUE AS unknown_abv,
           keyword IS NULL AS default_country,
           stated_color IS NULL AS default_color,
           line_no > min(line_no) OVER (PARTITION BY packed) AS repeated
    FROM shop_fields
    JOIN parse_shop_lines USING (line_no)
    JOIN stated_colors USING (line_no)
    JOIN normalize_countries ON dataset = 'shop' AND row_id = line_no
    WHERE packed <> ''
)
SELECT line_no, problem
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (line_no)) INTO NAME problem VALUE applies)
WHERE applies
UNION ALL
SELECT line_no, 'blank' FROM shop_lines WHERE coalesce(packed, '') = ''
