-- Monthly trend within each department.
WITH g AS (SELECT department, strftime(admit_date, '%Y-%m') AS admit_month, COUNT(*) AS n, SUM(readmitted_30d) AS r
           FROM encounters GROUP BY ALL)
SELECT department, admit_month, n::BIGINT AS encounters, r::BIGINT AS readmissions,
       ((20000 * r + n) // (2 * n)) / 100.0 AS readmit_rate_pct,
       round(AVG(100.0 * r / n) OVER (PARTITION BY department ORDER BY admit_month NULLS FIRST
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) + 1e-9, 2) AS rolling_3mo_avg_rate
FROM g ORDER BY department, admit_month NULLS FIRST
