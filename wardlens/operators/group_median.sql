-- Exact medians per non-null department.
SELECT department, median(bmi::DOUBLE) AS bmi_median, median(satisfaction_score::DOUBLE) AS satisfaction_median
FROM encounters WHERE department IS NOT NULL GROUP BY department
