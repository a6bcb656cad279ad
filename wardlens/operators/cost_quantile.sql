-- Exact interpolated 75th percentile of present bills.
SELECT 0.75::DOUBLE AS q, quantile_cont(billing_amount::DOUBLE, 0.75) AS value FROM encounters
