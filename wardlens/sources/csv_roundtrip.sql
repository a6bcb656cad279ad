-- A written and re-read CSV folder equals its input.
SELECT * FROM encounters
