-- First five encounters by encounter number.
SELECT * FROM encounters ORDER BY encounter_id LIMIT 5
