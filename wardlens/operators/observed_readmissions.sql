WITH visits AS (
    SELECT DISTINCT encounter_id, patient_id, admit_date, discharge_date FROM encounters
    UNION ALL
    SELECT DISTINCT encounter_id, patient_id, admit_date, discharge_date FROM pending_encounters
    WHERE encounter_id NOT IN (SELECT encounter_id FROM encounters)
), returns AS (
    SELECT v.encounter_id, r.encounter_id AS return_encounter_id, r.admit_date - v.discharge_date AS days_to_return
    FROM visits v JOIN visits r
      ON r.patient_id = v.patient_id AND r.encounter_id <> v.encounter_id AND r.admit_date >= v.discharge_date
    WHERE v.patient_id <> 'P000000000'
    QUALIFY row_number() OVER (PARTITION BY v.encounter_id ORDER BY r.admit_date, r.encounter_id) = 1
)
SELECT encounter_id, patient_id, discharge_date, return_encounter_id, days_to_return::INT AS days_to_return,
    CASE WHEN days_to_return <= 30 THEN 1
         WHEN patient_id <> 'P000000000' AND (SELECT max(admit_date) FROM visits) - discharge_date >= 30 THEN 0
    END AS returned_30d
FROM visits LEFT JOIN returns USING (encounter_id)
