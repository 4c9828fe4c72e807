SELECT subscription_type,
       count(*) AS user_count,
       (100 * count(*) / sum(count(*)) OVER ())::DECIMAL(30, 11)::DECIMAL(5, 2) AS percentage,
       avg(year(age(DATE '2025-02-28', registration_date))) AS avg_years_registered,
       min(registration_date) AS earliest_registration,
       max(registration_date) AS latest_registration
FROM users
GROUP BY subscription_type
