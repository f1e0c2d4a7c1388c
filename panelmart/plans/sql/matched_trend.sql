-- Like-for-like index of zips seen in consecutive months, beside the median's.
WITH dedup AS (SELECT DISTINCT region_id, region_name, state, metro, county_name, COLUMNS('^m_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM zip_home_values),
cells AS (UNPIVOT dedup ON COLUMNS('^m_[0-9]{4}_[0-9]{2}_[0-9]{2}$') INTO NAME label VALUE value),
panel AS (
  SELECT CASE WHEN length(region_name) < 5 THEN lpad(region_name, 5, '0') ELSE region_name END AS zip_code,
         state, metro, county_name AS county,
         strptime(label, 'm_%Y_%m_%d')::DATE AS month, value
  FROM cells WHERE NOT isnan(value)
),
staged AS (
  SELECT zip_code, state, metro, county, month, value,
         state = 'RX' AS is_focus_state, starts_with(metro, 'Harlow Bay') AS is_focus_metro
  FROM panel WHERE value > 10000
),
cohorts AS (
  SELECT 'national_median' AS cohort, zip_code, month, value FROM staged
  UNION ALL SELECT 'state_median', zip_code, month, value FROM staged WHERE is_focus_state
  UNION ALL SELECT 'focus_median', zip_code, month, value FROM staged WHERE is_focus_metro
),
months AS (
  SELECT cohort, month, quantile_disc(value, 0.5) AS median, lag(month) OVER (PARTITION BY cohort ORDER BY month) AS before
  FROM cohorts GROUP BY cohort, month
),
moves AS (
  SELECT m.cohort, m.month, any_value(m.median) AS median, count(p.value) AS matched_zips, coalesce(avg(ln(c.value / p.value)), 0) AS move
  FROM months m JOIN cohorts c ON c.cohort = m.cohort AND c.month = m.month
  LEFT JOIN cohorts p ON p.cohort = m.cohort AND p.month = m.before AND p.zip_code = c.zip_code
  GROUP BY m.cohort, m.month
)
SELECT cohort, month, matched_zips, 100 * exp(sum(move) OVER series) AS matched_index, median / first_value(median) OVER series * 100 AS median_index
FROM moves WINDOW series AS (PARTITION BY cohort ORDER BY month)
