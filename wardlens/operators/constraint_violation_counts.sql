-- Rows failing each row rule.
SELECT 'chk_age' AS rule, COUNT(*) FILTER (WHERE NOT (age BETWEEN 0 AND 120))::BIGINT AS failed_rows FROM encounters
UNION ALL
SELECT 'chk_los', COUNT(*) FILTER (WHERE NOT (length_of_stay_days > 0))::BIGINT FROM encounters
