-- Pearson correlation of five columns with the label.
SELECT * FROM (
SELECT 'age' AS feature,
       CASE WHEN regr_count(readmitted_30d::DOUBLE, age::DOUBLE) >= 2 AND regr_sxx(readmitted_30d::DOUBLE, age::DOUBLE) > 0
                 AND regr_syy(readmitted_30d::DOUBLE, age::DOUBLE) > 0
            THEN regr_sxy(readmitted_30d::DOUBLE, age::DOUBLE)
                 / sqrt(regr_sxx(readmitted_30d::DOUBLE, age::DOUBLE) * regr_syy(readmitted_30d::DOUBLE, age::DOUBLE)) END AS correlation
FROM encounters
UNION ALL
SELECT 'comorbidity_count' AS feature,
       CASE WHEN regr_count(readmitted_30d::DOUBLE, comorbidity_count::DOUBLE) >= 2 AND regr_sxx(readmitted_30d::DOUBLE, comorbidity_count::DOUBLE) > 0
                 AND regr_syy(readmitted_30d::DOUBLE, comorbidity_count::DOUBLE) > 0
            THEN regr_sxy(readmitted_30d::DOUBLE, comorbidity_count::DOUBLE)
                 / sqrt(regr_sxx(readmitted_30d::DOUBLE, comorbidity_count::DOUBLE) * regr_syy(readmitted_30d::DOUBLE, comorbidity_count::DOUBLE)) END AS correlation
FROM encounters
UNION ALL
SELECT 'length_of_stay_days' AS feature,
       CASE WHEN regr_count(readmitted_30d::DOUBLE, length_of_stay_days::DOUBLE) >= 2 AND regr_sxx(readmitted_30d::DOUBLE, length_of_stay_days::DOUBLE) > 0
                 AND regr_syy(readmitted_30d::DOUBLE, length_of_stay_days::DOUBLE) > 0
            THEN regr_sxy(readmitted_30d::DOUBLE, length_of_stay_days::DOUBLE)
                 / sqrt(regr_sxx(readmitted_30d::DOUBLE, length_of_stay_days::DOUBLE) * regr_syy(readmitted_30d::DOUBLE, length_of_stay_days::DOUBLE)) END AS correlation
FROM encounters
UNION ALL
SELECT 'billing_amount' AS feature,
       CASE WHEN regr_count(readmitted_30d::DOUBLE, billing_amount::DOUBLE) >= 2 AND regr_sxx(readmitted_30d::DOUBLE, billing_amount::DOUBLE) > 0
                 AND regr_syy(readmitted_30d::DOUBLE, billing_amount::DOUBLE) > 0
            THEN regr_sxy(readmitted_30d::DOUBLE, billing_amount::DOUBLE)
                 / sqrt(regr_sxx(readmitted_30d::DOUBLE, billing_amount::DOUBLE) * regr_syy(readmitted_30d::DOUBLE, billing_amount::DOUBLE)) END AS correlation
FROM encounters
UNION ALL
SELECT 'readmitted_30d' AS feature,
       CASE WHEN regr_count(readmitted_30d::DOUBLE, readmitted_30d::DOUBLE) >= 2 AND regr_sxx(readmitted_30d::DOUBLE, readmitted_30d::DOUBLE) > 0
                 AND regr_syy(readmitted_30d::DOUBLE, readmitted_30d::DOUBLE) > 0
            THEN regr_sxy(readmitted_30d::DOUBLE, readmitted_30d::DOUBLE)
                 / sqrt(regr_sxx(readmitted_30d::DOUBLE, readmitted_30d::DOUBLE) * regr_syy(readmitted_30d::DOUBLE, readmitted_30d::DOUBLE)) END AS correlation
FROM encounters
) ORDER BY correlation DESC NULLS LAST
