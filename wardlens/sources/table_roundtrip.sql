-- A saved and re-read table equals its input.
SELECT * FROM encounters
