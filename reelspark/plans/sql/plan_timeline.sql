WITH spans AS (
    SELECT user_id, plan_name,
           coalesce(valid_from_dttm, '-infinity') AS first_day,
           coalesce(valid_to_dttm + 1, 'infinity') AS beyond
    FROM plan_periods
    WHERE user_id IS NOT NULL AND plan_name IS NOT NULL
),
days AS (
    SELECT user_id, day, (
               SELECT plan_name
               FROM spans
               WHERE spans.user_id = turns.user_id AND first_day <= day AND day < beyond
               ORDER BY first_day DESC, plan_name
               LIMIT 1
           ) AS plan_name
    FROM (SELECT user_id, first_day AS day FROM spans UNION SELECT user_id, beyond FROM spans) turns
),
changes AS (
    SELECT * FROM days
    QUALIFY plan_name IS DISTINCT FROM lag(plan_name) OVER (PARTITION BY user_id ORDER BY day)
)
SELECT user_id, plan_name,
       nullif(day, '-infinity') AS valid_from_dttm,
       nullif(lead(day) OVER (PARTITION BY user_id ORDER BY day), 'infinity') - 1 AS valid_to_dttm
FROM changes
QUALIFY plan_name IS NOT NULL
