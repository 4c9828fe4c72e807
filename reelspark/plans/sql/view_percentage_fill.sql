SELECT view_id, user_id,
       coalesce(reported, mean) AS viewed_percentage,
       reported IS NULL AND mean IS NOT NULL AS was_filled
FROM (
    SELECT view_id, user_id, viewed_percentage AS reported,
           (SELECT round(avg(viewed_percentage))::INT
            FROM viewing_history WHERE user_id = v.user_id) AS mean
    FROM viewing_history v
)
