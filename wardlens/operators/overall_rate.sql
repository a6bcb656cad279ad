-- Overall rate over labelled rows, as a fraction and a percentage.
SELECT COUNT(readmitted_30d)::BIGINT AS labelled_rows, SUM(readmitted_30d)::BIGINT AS readmissions,
       SUM(readmitted_30d)::DOUBLE / NULLIF(COUNT(readmitted_30d), 0) AS readmit_rate,
       100.0 * SUM(readmitted_30d)::DOUBLE / NULLIF(COUNT(readmitted_30d), 0) AS readmit_rate_pct
FROM encounters
