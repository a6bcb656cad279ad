-- Rows breaking the age or stay rule, with the broken rule names.
WITH c AS (SELECT encounter_id, age, length_of_stay_days,
                  list_filter([CASE WHEN NOT (age BETWEEN 0 AND 120) THEN 'chk_age' END,
                               CASE WHEN NOT (length_of_stay_days > 0) THEN 'chk_los' END], lambda x: x IS NOT NULL) AS failed_rules
           FROM encounters)
SELECT * FROM c WHERE len(failed_rules) > 0
