FROM (
    SELECT user_id, plan_name, billing_cycle,
           greatest(p.valid_from_dttm, b.valid_from_dttm) AS valid_from_dttm,
           least(p.valid_to_dttm, b.valid_to_dttm) AS valid_to_dttm
    FROM plan_periods p JOIN billing_periods b USING (user_id)
)
WHERE valid_from_dttm <= valid_to_dttm
