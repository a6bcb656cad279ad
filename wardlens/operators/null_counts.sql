-- Missing values per column, in table order.
SELECT column_name, null_count FROM (
SELECT 'encounter_id' AS column_name, COUNT(*) FILTER (WHERE encounter_id IS NULL)::BIGINT AS null_count, 0 AS pos FROM encounters
UNION ALL SELECT 'patient_id' AS column_name, COUNT(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS null_count, 1 AS pos FROM encounters
UNION ALL SELECT 'age' AS column_name, COUNT(*) FILTER (WHERE age IS NULL)::BIGINT AS null_count, 2 AS pos FROM encounters
UNION ALL SELECT 'gender' AS column_name, COUNT(*) FILTER (WHERE gender IS NULL)::BIGINT AS null_count, 3 AS pos FROM encounters
UNION ALL SELECT 'department' AS column_name, COUNT(*) FILTER (WHERE department IS NULL)::BIGINT AS null_count, 4 AS pos FROM encounters
UNION ALL SELECT 'branch' AS column_name, COUNT(*) FILTER (WHERE branch IS NULL)::BIGINT AS null_count, 5 AS pos FROM encounters
UNION ALL SELECT 'insurance_type' AS column_name, COUNT(*) FILTER (WHERE insurance_type IS NULL)::BIGINT AS null_count, 6 AS pos FROM encounters
UNION ALL SELECT 'admission_type' AS column_name, COUNT(*) FILTER (WHERE admission_type IS NULL)::BIGINT AS null_count, 7 AS pos FROM encounters
UNION ALL SELECT 'admit_date' AS column_name, COUNT(*) FILTER (WHERE admit_date IS NULL)::BIGINT AS null_count, 8 AS pos FROM encounters
UNION ALL SELECT 'discharge_date' AS column_name, COUNT(*) FILTER (WHERE discharge_date IS NULL)::BIGINT AS null_count, 9 AS pos FROM encounters
UNION ALL SELECT 'length_of_stay_days' AS column_name, COUNT(*) FILTER (WHERE length_of_stay_days IS NULL)::BIGINT AS null_count, 10 AS pos FROM encounters
UNION ALL SELECT 'comorbidity_count' AS column_name, COUNT(*) FILTER (WHERE comorbidity_count IS NULL)::BIGINT AS null_count, 11 AS pos FROM encounters
UNION ALL SELECT 'systolic_bp' AS column_name, COUNT(*) FILTER (WHERE systolic_bp IS NULL)::BIGINT AS null_count, 12 AS pos FROM encounters
UNION ALL SELECT 'bmi' AS column_name, COUNT(*) FILTER (WHERE bmi IS NULL)::BIGINT AS null_count, 13 AS pos FROM encounters
UNION ALL SELECT 'glucose_level' AS column_name, COUNT(*) FILTER (WHERE glucose_level IS NULL)::BIGINT AS null_count, 14 AS pos FROM encounters
UNION ALL SELECT 'billing_amount' AS column_name, COUNT(*) FILTER (WHERE billing_amount IS NULL)::BIGINT AS null_count, 15 AS pos FROM encounters
UNION ALL SELECT 'satisfaction_score' AS column_name, COUNT(*) FILTER (WHERE satisfaction_score IS NULL)::BIGINT AS null_count, 16 AS pos FROM encounters
UNION ALL SELECT 'readmitted_30d' AS column_name, COUNT(*) FILTER (WHERE readmitted_30d IS NULL)::BIGINT AS null_count, 17 AS pos FROM encounters
UNION ALL SELECT 'received_at' AS column_name, COUNT(*) FILTER (WHERE received_at IS NULL)::BIGINT AS null_count, 18 AS pos FROM encounters
) ORDER BY pos
