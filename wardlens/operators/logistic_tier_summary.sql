-- Size, share, positives, rate and mean score per risk tier.
WITH s AS (SELECT CASE WHEN age IS NULL OR comorbidity_count IS NULL OR length_of_stay_days IS NULL THEN NULL
            ELSE least(greatest(1.0 / (1.0 + exp(-(-4.2 + 0.028 * age + 0.55 * comorbidity_count
                 + 0.10 * length_of_stay_days
                 + CASE WHEN admission_type = 'Emergency' THEN 0.6 ELSE 0.0 END
                 + CASE WHEN insurance_type = 'Self-Pay' THEN 0.4 ELSE 0.0 END
                 + CASE WHEN department IN ('Oncology', 'Cardiology') THEN 0.3 ELSE 0.0 END))),
                 0.02), 0.95) END AS readmit_score, readmitted_30d FROM encounters),
     t AS (SELECT CASE WHEN readmit_score > 0 AND readmit_score <= 0.33 THEN 'Low'
            WHEN readmit_score > 0.33 AND readmit_score <= 0.66 THEN 'Medium'
            WHEN readmit_score > 0.66 AND readmit_score <= 1 THEN 'High' END AS risk_tier, readmit_score, readmitted_30d FROM s),
     levels(risk_tier, pos) AS (VALUES ('Low', 0), ('Medium', 1), ('High', 2)),
     g AS (SELECT risk_tier, COUNT(*) AS n, SUM(readmitted_30d) AS r, AVG(readmit_score) AS a
           FROM t WHERE risk_tier IS NOT NULL GROUP BY risk_tier)
SELECT l.risk_tier,
       COALESCE(g.n, 0)::BIGINT AS encounters,
       100.0 * COALESCE(g.n, 0) / SUM(COALESCE(g.n, 0)) OVER () AS share_pct,
       g.r::BIGINT AS readmissions,
       ((20000 * g.r + g.n) // (2 * g.n)) / 100.0 AS readmit_rate_pct,
       g.a AS avg_score
FROM levels l LEFT JOIN g ON l.risk_tier = g.risk_tier
ORDER BY l.pos
