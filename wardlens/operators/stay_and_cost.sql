-- Exactly rounded mean stay and mean bill per branch and admission type.
WITH g AS (SELECT branch, admission_type, SUM(length_of_stay_days)::HUGEINT AS ls, COUNT(length_of_stay_days) AS ln,
                  SUM(billing_amount * 100)::HUGEINT AS bs, COUNT(billing_amount) AS bn
           FROM encounters GROUP BY branch, admission_type)
SELECT branch, admission_type,
       CASE WHEN ln > 0 THEN sign(ls) * ((20 * abs(ls) + ln) // (2 * ln)) / 10.0 END AS avg_los,
       CASE WHEN bn > 0 THEN sign(bs) * ((2 * abs(bs) + 100 * bn) // (200 * bn)) * 1.0 END AS avg_billing
FROM g ORDER BY branch NULLS FIRST, avg_billing DESC NULLS LAST
