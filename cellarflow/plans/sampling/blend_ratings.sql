SELECT rating_no, line_no, rating,
       least(greatest(round_even(coalesce(avg_rating, 3), 0), 1), 5)::INTEGER AS base_rating, n_matches,
       round(0.65 * base_rating + 0.35 * (1 + n_matches))::INTEGER AS blended_rating
FROM flagged_training_table
WHERE line_no IS NOT NULL
