WITH visits AS (
    SELECT DISTINCT encounter_id, patient_id, admit_date, discharge_date, billing_amount FROM encounters
    UNION ALL
    SELECT DISTINCT encounter_id, patient_id, admit_date, discharge_date, billing_amount FROM pending_encounters
    WHERE encounter_id NOT IN (SELECT encounter_id FROM encounters)
), ends AS (
    SELECT *, greatest(admit_date, coalesce(discharge_date, admit_date)) AS end_date
    FROM visits WHERE patient_id <> 'P000000000' AND admit_date IS NOT NULL
), starts AS (
    SELECT *, coalesce(admit_date > 30 + max(end_date) OVER (
        PARTITION BY patient_id ORDER BY admit_date, encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS new_episode
    FROM ends
), chained AS (
    SELECT *, count_if(new_episode) OVER (PARTITION BY patient_id ORDER BY admit_date, encounter_id) AS episode FROM starts
)
SELECT arg_min(encounter_id, (admit_date, encounter_id)) AS first_encounter_id, patient_id, min(admit_date) AS start_date,
    max(end_date) AS end_date, count(*) AS visits, sum(billing_amount)::DECIMAL(20, 2) AS total_billing
FROM chained GROUP BY patient_id, episode
