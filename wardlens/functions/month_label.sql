-- Admit year and month as yyyy-MM text.
SELECT encounter_id, admit_date, strftime(admit_date, '%Y-%m') AS admit_month
FROM encounters
