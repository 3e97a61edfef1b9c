SELECT event_id, e.user_id, item_id, rating, persona_country, persona_color, persona_price, persona_abv,
       p.user_id IS NOT NULL AS has_account
FROM (SELECT DISTINCT * FROM rating_feed) e
LEFT JOIN personas p USING (user_id)
