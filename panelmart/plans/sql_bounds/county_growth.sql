-- Exact lower median per focus-metro county and month and its 12-row growth; the approximate job's medians must lie within 1%.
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
county_medians AS (
  SELECT state, county, month, quantile_disc(value, 0.5) AS county_median
  FROM staged WHERE is_focus_metro GROUP BY state, county, month
)
SELECT state, county, month, county_median,
       (county_median - lag(county_median, 12) OVER w) / NULLIF(lag(county_median, 12) OVER w, 0) AS county_yoy
FROM county_medians WINDOW w AS (PARTITION BY state, county ORDER BY month)
