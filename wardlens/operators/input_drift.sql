WITH rows AS (
    SELECT DISTINCT ON (encounter_id) 'known' AS side, * EXCLUDE (readmitted_30d) FROM encounters
    UNION ALL BY NAME
    SELECT DISTINCT ON (encounter_id) 'new' AS side, * FROM pending_encounters
), texts AS (
    SELECT * FROM (SELECT side, gender, department, branch, insurance_type, admission_type FROM rows)
    UNPIVOT INCLUDE NULLS (value FOR input IN (gender, department, branch, insurance_type, admission_type))
), numbers AS (
    SELECT * FROM (
        SELECT side, age::DOUBLE AS age, comorbidity_count::DOUBLE AS comorbidity_count, length_of_stay_days::DOUBLE AS length_of_stay_days,
            systolic_bp::DOUBLE AS systolic_bp, bmi::DOUBLE AS bmi, glucose_level::DOUBLE AS glucose_level, billing_amount::DOUBLE AS billing_amount
        FROM rows
    ) UNPIVOT INCLUDE NULLS (value FOR input IN (age, comorbidity_count, length_of_stay_days, systolic_bp, bmi, glucose_level, billing_amount))
), nulls AS (
    SELECT input, avg((value IS NULL)::INT) FILTER (side = 'known') AS known_null_share, avg((value IS NULL)::INT) FILTER (side = 'new') AS pending_null_share
    FROM (SELECT side, input, value FROM texts UNION ALL SELECT side, input, value::VARCHAR FROM numbers) GROUP BY input
), text_levels AS (
    SELECT input, value, count_if(side = 'known') AS k, count_if(side = 'new') AS n FROM texts WHERE value IS NOT NULL GROUP BY input, value
), text_shares AS (
    SELECT *, k / nullif(sum(k) OVER (PARTITION BY input), 0) AS ks, n / nullif(sum(n) OVER (PARTITION BY input), 0) AS ns FROM text_levels
), number_levels AS (
    SELECT input, value, count_if(side = 'known') AS k, count_if(side = 'new') AS n FROM numbers WHERE value IS NOT NULL GROUP BY input, value
), number_shares AS (
    SELECT *, sum(k) OVER (PARTITION BY input ORDER BY value) / nullif(sum(k) OVER (PARTITION BY input), 0) AS ks,
        sum(n) OVER (PARTITION BY input ORDER BY value) / nullif(sum(n) OVER (PARTITION BY input), 0) AS ns,
        coalesce(value BETWEEN min(value) FILTER (k > 0) OVER (PARTITION BY input) AND max(value) FILTER (k > 0) OVER (PARTITION BY input), false) AS usual
    FROM number_levels
), compared AS (
    SELECT input, sum(n) FILTER (k = 0) AS new_values, sum(abs(ks - ns)) / 2 AS drift FROM text_shares GROUP BY input
    UNION ALL
    SELECT input, sum(n) FILTER (NOT usual), max(abs(ks - ns)) FROM number_shares GROUP BY input
)
SELECT input, known_null_share, pending_null_share, coalesce(new_values, 0)::BIGINT AS new_values, drift FROM nulls LEFT JOIN compared USING (input)
