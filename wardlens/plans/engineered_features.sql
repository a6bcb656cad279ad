-- The analysis table: median imputation plus age bin, month, cost and comorbidity flags.
WITH m AS (SELECT department, median(bmi::DOUBLE) AS mb, median(satisfaction_score::DOUBLE) AS ms
           FROM encounters WHERE department IS NOT NULL GROUP BY department),
     cut AS (SELECT quantile_cont(billing_amount::DOUBLE, 0.75) AS c FROM encounters)
SELECT encounter_id, patient_id, age, gender, e.department, branch, insurance_type, admission_type, admit_date, discharge_date, length_of_stay_days, comorbidity_count, systolic_bp, COALESCE(e.bmi::DOUBLE, m.mb) AS bmi, glucose_level, billing_amount, COALESCE(e.satisfaction_score::DOUBLE, m.ms) AS satisfaction_score, readmitted_30d, received_at,
       CASE WHEN age > 0 AND age <= 30 THEN '<30' WHEN age > 30 AND age <= 50 THEN '30-50'
            WHEN age > 50 AND age <= 70 THEN '51-70' WHEN age > 70 AND age <= 120 THEN '70+' END AS age_bucket,
       strftime(admit_date, '%Y-%m') AS admit_month,
       CASE WHEN billing_amount::DOUBLE > cut.c THEN 1 ELSE 0 END::INTEGER AS is_high_cost,
       CASE WHEN comorbidity_count >= 3 THEN 1 ELSE 0 END::INTEGER AS high_comorbidity
FROM encounters e LEFT JOIN m ON e.department = m.department, cut
