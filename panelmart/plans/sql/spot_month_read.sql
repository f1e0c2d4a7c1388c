-- The spot month columns of every distinct source row, NaN as NULL.
WITH dedup AS (SELECT DISTINCT region_id, m_2010_06_30, m_2020_06_30, m_2026_06_30 FROM zip_home_values)
SELECT region_id, DATE '2010-06-30' AS month, CASE WHEN isnan(m_2010_06_30) THEN NULL ELSE m_2010_06_30 END AS value FROM dedup
UNION ALL SELECT region_id, DATE '2020-06-30', CASE WHEN isnan(m_2020_06_30) THEN NULL ELSE m_2020_06_30 END FROM dedup
UNION ALL SELECT region_id, DATE '2026-06-30', CASE WHEN isnan(m_2026_06_30) THEN NULL ELSE m_2026_06_30 END FROM dedup
