-- Report age band of every encounter.
SELECT encounter_id, age,
       CASE WHEN age < 30 THEN '<30'
            WHEN age BETWEEN 30 AND 50 THEN '30-50'
            WHEN age BETWEEN 51 AND 70 THEN '51-70'
            ELSE '70+' END AS age_bucket
FROM encounters
