-- A CSV folder loaded with inferred types: the written rows, with the decimals as doubles
-- (whole numbers and dates keep their values).
SELECT
    encounter_id,
    patient_id,
    age,
    gender,
    department,
    branch,
    insurance_type,
    admission_type,
    admit_date,
    discharge_date,
    length_of_stay_days,
    comorbidity_count,
    systolic_bp,
    CAST(bmi AS DOUBLE) AS bmi,
    glucose_level,
    CAST(billing_amount AS DOUBLE) AS billing_amount,
    CAST(satisfaction_score AS DOUBLE) AS satisfaction_score,
    readmitted_30d,
    received_at
FROM encounters
