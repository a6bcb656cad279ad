-- Name of each slot of the encoded input vector.
WITH lv AS (
  SELECT 0 AS c, 'gender' AS col, gender AS v FROM (SELECT DISTINCT gender FROM encounters WHERE gender IS NOT NULL)
  UNION ALL SELECT 1, 'department', department FROM (SELECT DISTINCT department FROM encounters WHERE department IS NOT NULL)
  UNION ALL SELECT 2, 'branch', branch FROM (SELECT DISTINCT branch FROM encounters WHERE branch IS NOT NULL)
  UNION ALL SELECT 3, 'insurance_type', insurance_type FROM (SELECT DISTINCT insurance_type FROM encounters WHERE insurance_type IS NOT NULL)
  UNION ALL SELECT 4, 'admission_type', admission_type FROM (SELECT DISTINCT admission_type FROM encounters WHERE admission_type IS NOT NULL)
  UNION ALL SELECT 5 + i, name, NULL FROM (VALUES (0, 'age'), (1, 'comorbidity_count'), (2, 'length_of_stay_days'),
       (3, 'systolic_bp'), (4, 'bmi'), (5, 'glucose_level'), (6, 'billing_amount')) AS t(i, name))
SELECT (ROW_NUMBER() OVER (ORDER BY c, v) - 1)::BIGINT AS slot,
       CASE WHEN v IS NULL THEN col ELSE col || '_' || v END AS feature
FROM lv
