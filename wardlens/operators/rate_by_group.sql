-- Unrounded percentage per non-null department over labelled rows.
SELECT department, 100.0 * SUM(readmitted_30d)::DOUBLE / NULLIF(COUNT(readmitted_30d), 0) AS readmit_rate_pct
FROM encounters WHERE department IS NOT NULL GROUP BY department
ORDER BY readmit_rate_pct DESC NULLS LAST
