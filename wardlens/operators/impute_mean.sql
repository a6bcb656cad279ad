-- Null BMI filled with the exactly rounded mean BMI of the same department.
WITH m AS (SELECT department, SUM(bmi * 10)::HUGEINT AS s, COUNT(bmi) AS n FROM encounters
           WHERE department IS NOT NULL GROUP BY department),
     f AS (SELECT department, CASE WHEN n > 0 THEN (sign(s) * ((2 * abs(s) + n) // (2 * n)) / 10.0)::DECIMAL(4,1) END AS fill FROM m)
SELECT encounter_id, patient_id, age, gender, e.department, branch, insurance_type, admission_type, admit_date, discharge_date, length_of_stay_days, comorbidity_count, systolic_bp, COALESCE(e.bmi, f.fill) AS bmi, glucose_level, billing_amount, satisfaction_score, readmitted_30d, received_at
FROM encounters e LEFT JOIN f ON e.department = f.department
