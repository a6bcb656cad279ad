-- Null BMI and satisfaction filled with the department median, as doubles.
WITH m AS (SELECT department, median(bmi::DOUBLE) AS mb, median(satisfaction_score::DOUBLE) AS ms
           FROM encounters WHERE department IS NOT NULL GROUP BY department)
SELECT encounter_id, patient_id, age, gender, e.department, branch, insurance_type, admission_type, admit_date, discharge_date, length_of_stay_days, comorbidity_count, systolic_bp, COALESCE(e.bmi::DOUBLE, m.mb) AS bmi, glucose_level, billing_amount, COALESCE(e.satisfaction_score::DOUBLE, m.ms) AS satisfaction_score, readmitted_30d, received_at
FROM encounters e LEFT JOIN m ON e.department = m.department
