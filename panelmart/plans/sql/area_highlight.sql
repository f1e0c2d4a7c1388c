-- One county in the zip map, among all growth multiples and among all distances from peak.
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
placed AS (
  SELECT state, county, month, value, row_number() OVER (PARTITION BY state, county, month ORDER BY value) AS place,
         count(*) OVER (PARTITION BY state, county, month) AS n
  FROM staged WHERE is_focus_metro
),
middles AS (
  SELECT state, county, month, value AS county_median, row_number() OVER (PARTITION BY state, county ORDER BY month) AS nth
  FROM placed WHERE place = (n + 1) // 2
),
focus AS (SELECT *, row_number() OVER (PARTITION BY zip_code ORDER BY month) AS nth FROM staged WHERE is_focus_metro),
latest AS (SELECT * FROM focus WHERE month = (SELECT max(month) FROM focus)),
peaks AS (SELECT state, county, arg_max(county_median, month) / max(county_median) - 1 AS off_peak FROM middles GROUP BY state, county),
measures AS (
  SELECT 'map' AS dataset, l.state, l.county, l.zip_code, l.value / y.value - 1 AS measure
  FROM latest l LEFT JOIN focus y ON y.zip_code = l.zip_code AND y.nth = l.nth - 12
  UNION ALL
  SELECT 'multiple', l.state, l.county, l.zip_code, l.value / b.value
  FROM latest l JOIN focus b ON b.zip_code = l.zip_code AND b.month = DATE '2012-01-31'
  UNION ALL
  SELECT 'off_peak', state, county, NULL, off_peak FROM peaks
)
SELECT *, coalesce(state = 'RX' AND county = 'Alderwick County', FALSE) AS is_selected FROM measures
WHERE dataset <> 'map' OR (state = 'RX' AND county = 'Alderwick County')
