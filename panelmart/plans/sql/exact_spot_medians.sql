-- Exact interpolated national median of raw values above the floor for the spot months.
WITH dedup AS (SELECT DISTINCT region_id, m_2010_06_30, m_2020_06_30, m_2026_06_30 FROM zip_home_values),
cells AS (
  SELECT DATE '2010-06-30' AS month, m_2010_06_30 AS value FROM dedup
  UNION ALL SELECT DATE '2020-06-30', m_2020_06_30 FROM dedup
  UNION ALL SELECT DATE '2026-06-30', m_2026_06_30 FROM dedup
),
months AS (SELECT * FROM (VALUES (DATE '2010-06-30'), (DATE '2020-06-30'), (DATE '2026-06-30')) t(month)),
kept AS (SELECT * FROM cells WHERE value IS NOT NULL AND NOT isnan(value) AND value > 10000)
SELECT m.month, count(k.value) AS n_values, median(k.value) AS exact_median
FROM months m LEFT JOIN kept k ON k.month = m.month GROUP BY m.month
