WITH visits AS (
    SELECT DISTINCT encounter_id, patient_id, admit_date, discharge_date, department, billing_amount FROM encounters
    UNION ALL
    SELECT DISTINCT encounter_id, patient_id, admit_date, discharge_date, department, billing_amount FROM pending_encounters
    WHERE encounter_id NOT IN (SELECT encounter_id FROM encounters)
), returns AS (
    SELECT v.encounter_id, r.encounter_id AS return_encounter_id, r.admit_date - v.discharge_date AS days_to_return, r.billing_amount AS bill
    FROM visits v JOIN visits r
      ON r.patient_id = v.patient_id AND r.encounter_id <> v.encounter_id AND r.admit_date >= v.discharge_date
    WHERE v.patient_id <> 'P000000000'
    QUALIFY row_number() OVER (PARTITION BY v.encounter_id ORDER BY r.admit_date, r.encounter_id) = 1
), d AS (SELECT DISTINCT ON (encounter_id) * FROM pending_encounters),
     s AS (SELECT department, encounter_id, patient_id, CASE WHEN age IS NULL OR comorbidity_count IS NULL OR length_of_stay_days IS NULL THEN NULL
            ELSE least(greatest(1.0 / (1.0 + exp(-(-4.2 + 0.028 * age + 0.55 * comorbidity_count
                 + 0.10 * length_of_stay_days
                 + CASE WHEN admission_type = 'Emergency' THEN 0.6 ELSE 0.0 END
                 + CASE WHEN insurance_type = 'Self-Pay' THEN 0.4 ELSE 0.0 END
                 + CASE WHEN department IN ('Oncology', 'Cardiology') THEN 0.3 ELSE 0.0 END))),
                 0.02), 0.95) END AS readmit_score FROM d), flagged AS (
    SELECT department, count(*) AS flagged FROM s WHERE readmit_score > 0.66 GROUP BY department
), came_back AS (
    SELECT department, count(*) AS returns, avg(bill::DOUBLE) AS avg_return_bill
    FROM visits JOIN returns USING (encounter_id) WHERE days_to_return <= 30 GROUP BY department
)
SELECT f.department, flagged, coalesce(returns, 0) AS returns, avg_return_bill, flagged * avg_return_bill AS estimated_savings
FROM flagged f LEFT JOIN came_back c ON f.department IS NOT DISTINCT FROM c.department
