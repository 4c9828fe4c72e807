SELECT signup_id,
       length(typed) >= 8 AS long_enough,
       regexp_matches(typed, '\p{Nd}') AS has_digit,
       regexp_matches(typed, '[a-z]') AS has_lowercase,
       translate(typed, '!@#$%^&*()_+-=[]{};:"\|,.<>/?', '') <> typed AS has_special,
       long_enough AND has_digit AND has_lowercase AND has_special AS is_strong
FROM (SELECT signup_id, coalesce(password_text, '') AS typed FROM signups)
