SELECT line_no,
       CASE WHEN contains(color_wine, 'Red') THEN 'Red Wine'
            WHEN contains(color_wine, 'White') THEN 'White Wine'
            WHEN regexp_matches(color_wine, 'Sparkling|Champagne') THEN 'Sparkling & Champagne'
            WHEN regexp_matches(color_wine, 'rose|rosé|pink') THEN 'Pink and Rosé' END AS stated_color
FROM parse_shop_lines
