-- Ten highest-rate (age band, comorbidity count) segments of at least 20 rows.
WITH b AS (SELECT CASE WHEN age < 30 THEN '<30' WHEN age BETWEEN 30 AND 50 THEN '30-50'
                       WHEN age BETWEEN 51 AND 70 THEN '51-70' ELSE '70+' END AS age_bucket,
                  comorbidity_count, readmitted_30d FROM encounters)
SELECT age_bucket, comorbidity_count, COUNT(*)::BIGINT AS patients, ((20000 * SUM(readmitted_30d) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS readmit_rate_pct
FROM b GROUP BY age_bucket, comorbidity_count HAVING COUNT(*) >= 20
ORDER BY readmit_rate_pct DESC NULLS LAST, age_bucket NULLS FIRST, comorbidity_count NULLS FIRST
LIMIT 10
