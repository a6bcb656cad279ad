-- Balanced weights over the training side of the exact 80/20 class split.
WITH d AS (SELECT DISTINCT ON (encounter_id) encounter_id, readmitted_30d FROM encounters WHERE readmitted_30d IS NOT NULL),
     c AS (SELECT readmitted_30d, COUNT(*) AS k FROM d GROUP BY readmitted_30d),
     t AS (SELECT SUM(k) AS n, (SUM(k) + 4) // 5 AS t FROM c),
     s AS (SELECT c.readmitted_30d, c.k, (t.t * c.k) // t.n AS fl, (t.t * c.k) % t.n AS rem, t.t, t.n FROM c, t),
     q AS (SELECT *, fl + CASE WHEN ROW_NUMBER() OVER (ORDER BY rem DESC, readmitted_30d) <= t - SUM(fl) OVER () THEN 1 ELSE 0 END AS quota FROM s),
     tr AS (SELECT readmitted_30d, k - quota AS train_rows FROM q)
SELECT readmitted_30d, train_rows::BIGINT AS train_rows, SUM(train_rows) OVER ()::DOUBLE / (2 * train_rows) AS weight
FROM tr ORDER BY readmitted_30d
