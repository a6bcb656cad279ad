-- Rows and exactly rounded share of each fixed-score risk tier per department, all tiers shown.
WITH s AS (SELECT department, CASE WHEN age IS NULL OR comorbidity_count IS NULL OR length_of_stay_days IS NULL THEN NULL
            ELSE least(greatest(1.0 / (1.0 + exp(-(-4.2 + 0.028 * age + 0.55 * comorbidity_count
                 + 0.10 * length_of_stay_days
                 + CASE WHEN admission_type = 'Emergency' THEN 0.6 ELSE 0.0 END
                 + CASE WHEN insurance_type = 'Self-Pay' THEN 0.4 ELSE 0.0 END
                 + CASE WHEN department IN ('Oncology', 'Cardiology') THEN 0.3 ELSE 0.0 END))),
                 0.02), 0.95) END AS readmit_score FROM encounters),
     t AS (SELECT department, CASE WHEN readmit_score > 0 AND readmit_score <= 0.33 THEN 'Low'
            WHEN readmit_score > 0.33 AND readmit_score <= 0.66 THEN 'Medium'
            WHEN readmit_score > 0.66 AND readmit_score <= 1 THEN 'High' END AS risk_tier FROM s),
     levels(risk_tier, pos) AS (VALUES ('Low', 0), ('Medium', 1), ('High', 2)),
     g AS (SELECT department, COUNT(risk_tier) AS m FROM t GROUP BY department),
     c AS (SELECT department, risk_tier, COUNT(*) AS n FROM t WHERE risk_tier IS NOT NULL GROUP BY department, risk_tier)
SELECT g.department, l.risk_tier, COALESCE(c.n, 0)::BIGINT AS encounters,
       CASE WHEN g.m > 0 THEN ((20000 * COALESCE(c.n, 0) + g.m) // (2 * g.m)) / 100.0 END AS share_pct
FROM g CROSS JOIN levels l
LEFT JOIN c ON c.department IS NOT DISTINCT FROM g.department AND c.risk_tier = l.risk_tier
ORDER BY g.department NULLS FIRST, l.pos
