-- Three or more comorbidities; a null count gives 0.
SELECT encounter_id, comorbidity_count,
       CASE WHEN comorbidity_count >= 3 THEN 1 ELSE 0 END::INTEGER AS high_comorbidity
FROM encounters
