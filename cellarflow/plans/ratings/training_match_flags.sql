SELECT rating_no, line_no, rating, country_match, color_match, price_match, abv_match, n_matches / 4 AS similarity
FROM flagged_training_table
WHERE rating BETWEEN 1 AND 5
