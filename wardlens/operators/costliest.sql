-- Five largest bills per department with their position.
SELECT department, patient_id, billing_amount, dept_rank FROM (
  SELECT department, patient_id, billing_amount,
         ROW_NUMBER() OVER (PARTITION BY department ORDER BY billing_amount DESC NULLS LAST, patient_id ASC NULLS LAST)::BIGINT AS dept_rank
  FROM encounters) WHERE dept_rank <= 5
ORDER BY department NULLS FIRST, dept_rank
