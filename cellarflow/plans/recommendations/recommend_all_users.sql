SELECT user_id, rank_no, review_id, title, recommend_score FROM listed_reviews
