-- Rows, mean satisfaction, rate and mean bill per insurance type.
WITH g AS (SELECT insurance_type, COUNT(*) AS n, SUM(readmitted_30d) AS r,
                  SUM(satisfaction_score * 10)::HUGEINT AS ss, COUNT(satisfaction_score) AS sn,
                  SUM(billing_amount * 100)::HUGEINT AS bs, COUNT(billing_amount) AS bn
           FROM encounters GROUP BY insurance_type)
SELECT insurance_type, n::BIGINT AS patients,
       CASE WHEN sn > 0 THEN sign(ss) * ((200 * abs(ss) + 10 * sn) // (20 * sn)) / 100.0 END AS avg_satisfaction,
       ((20000 * r + n) // (2 * n)) / 100.0 AS readmit_rate_pct,
       CASE WHEN bn > 0 THEN sign(bs) * ((2 * abs(bs) + 100 * bn) // (200 * bn)) * 1.0 END AS avg_billing
FROM g ORDER BY readmit_rate_pct DESC NULLS LAST
