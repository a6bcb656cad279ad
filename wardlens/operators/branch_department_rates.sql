-- Department rates and ranks within each branch.
SELECT branch, department, COUNT(*)::BIGINT AS total_encounters, SUM(readmitted_30d)::BIGINT AS readmissions,
       ((20000 * SUM(readmitted_30d) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS readmit_rate_pct,
       RANK() OVER (PARTITION BY branch ORDER BY SUM(readmitted_30d)::DOUBLE / COUNT(*) DESC NULLS LAST)::BIGINT AS risk_rank
FROM encounters GROUP BY branch, department ORDER BY branch NULLS FIRST, risk_rank
