WITH periods AS (SELECT DISTINCT * FROM plan_periods WHERE user_id IS NOT NULL),
days AS (
    SELECT user_id, day, count(*) AS depth
    FROM (
        SELECT user_id,
               unnest(generate_series(
                   greatest(valid_from_dttm, DATE '2020-01-01') - DATE '2020-01-01',
                   least(valid_to_dttm, DATE '2025-02-28') - DATE '2020-01-01'
               )) AS day
        FROM periods
    )
    GROUP BY ALL
),
coverage AS (
    SELECT user_id, count(*) AS covered, count(*) FILTER (depth > 1) AS twice,
           max(day) - min(day) + 1 - count(*) AS gaps
    FROM days
    GROUP BY user_id
)
SELECT user_id,
       count(*) AS period_count,
       count(*) FILTER (valid_to_dttm < valid_from_dttm) AS inverted_count,
       coalesce(max(covered), 0) AS covered_days,
       coalesce(max(twice), 0) AS overlap_days,
       coalesce(max(gaps), 0) AS gap_days
FROM periods LEFT JOIN coverage USING (user_id)
GROUP BY user_id
