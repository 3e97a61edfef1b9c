SELECT * FROM wine_ratings WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5
