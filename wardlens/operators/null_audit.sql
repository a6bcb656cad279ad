-- Missing BMI and satisfaction values.
SELECT COUNT(*) FILTER (WHERE bmi IS NULL)::BIGINT AS missing_bmi,
       COUNT(*) FILTER (WHERE satisfaction_score IS NULL)::BIGINT AS missing_satisfaction
FROM encounters
