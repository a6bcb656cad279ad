WITH d AS (
    SELECT DISTINCT ON (encounter_id) department, comorbidity_count, readmitted_30d AS y,
        CASE WHEN age < 30 THEN '<30' WHEN age <= 50 THEN '30-50' WHEN age <= 70 THEN '51-70' ELSE '70+' END AS age_bucket
    FROM encounters WHERE readmitted_30d IS NOT NULL
), expected AS (
    SELECT department, y, avg(y) OVER (PARTITION BY age_bucket, comorbidity_count) AS chance FROM d
)
SELECT department, count(*) AS encounters, sum(y)::BIGINT AS readmissions, sum(chance) AS expected_readmissions,
    sum(y) / nullif(sum(chance), 0) AS ratio,
    sum(y) / nullif(sum(chance), 0) * 100 * (SELECT avg(y) FROM d) AS adjusted_rate_pct
FROM expected GROUP BY department
