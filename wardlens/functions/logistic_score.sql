-- Fixed-coefficient readmission probability, clamped to [0.02, 0.95].
SELECT encounter_id, CASE WHEN age IS NULL OR comorbidity_count IS NULL OR length_of_stay_days IS NULL THEN NULL
            ELSE least(greatest(1.0 / (1.0 + exp(-(-4.2 + 0.028 * age + 0.55 * comorbidity_count
                 + 0.10 * length_of_stay_days
                 + CASE WHEN admission_type = 'Emergency' THEN 0.6 ELSE 0.0 END
                 + CASE WHEN insurance_type = 'Self-Pay' THEN 0.4 ELSE 0.0 END
                 + CASE WHEN department IN ('Oncology', 'Cardiology') THEN 0.3 ELSE 0.0 END))),
                 0.02), 0.95) END AS readmit_score
FROM encounters
