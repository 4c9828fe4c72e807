WITH failures AS (
    SELECT list_filter([
               CASE WHEN length(typed) < 8 THEN 'long_enough' END,
               CASE WHEN NOT regexp_matches(typed, '\p{Nd}') THEN 'has_digit' END,
               CASE WHEN NOT regexp_matches(typed, '[a-z]') THEN 'has_lowercase' END,
               CASE WHEN translate(typed, '!@#$%^&*()_+-=[]{};:"\|,.<>/?', '') = typed
                    THEN 'has_special' END
           ], lambda rule: rule IS NOT NULL) AS rules
    FROM (SELECT coalesce(password_text, '') AS typed FROM signups)
)
SELECT rule_name,
       (SELECT count(*) FROM failures) AS checked,
       (SELECT count(*) FROM failures WHERE list_contains(rules, rule_name)) AS failed,
       (SELECT count(*) FROM failures WHERE rules = [rule_name]) AS failed_only_this
FROM unnest(['long_enough', 'has_digit', 'has_lowercase', 'has_special']) AS names(rule_name)
