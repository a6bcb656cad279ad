-- Rows, positives, exactly rounded rate and rank per department.
SELECT department, COUNT(*)::BIGINT AS total_encounters, SUM(readmitted_30d)::BIGINT AS readmissions,
       ((20000 * SUM(readmitted_30d) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS readmit_rate_pct,
       RANK() OVER (ORDER BY SUM(readmitted_30d)::DOUBLE / COUNT(*) DESC NULLS LAST)::BIGINT AS risk_rank
FROM encounters GROUP BY department ORDER BY readmit_rate_pct DESC NULLS LAST
