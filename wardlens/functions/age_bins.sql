-- Right-closed model age bins, null outside (0, 120].
SELECT encounter_id, age,
       CASE WHEN age > 0 AND age <= 30 THEN '<30'
            WHEN age > 30 AND age <= 50 THEN '30-50'
            WHEN age > 50 AND age <= 70 THEN '51-70'
            WHEN age > 70 AND age <= 120 THEN '70+' END AS age_bucket
FROM encounters
