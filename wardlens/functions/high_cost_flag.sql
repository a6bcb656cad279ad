-- Bills strictly above the interpolated 75th percentile of present bills.
WITH cut AS (SELECT quantile_cont(billing_amount::DOUBLE, 0.75) AS c FROM encounters)
SELECT encounter_id, billing_amount,
       CASE WHEN billing_amount::DOUBLE > cut.c THEN 1 ELSE 0 END::INTEGER AS is_high_cost
FROM encounters, cut
