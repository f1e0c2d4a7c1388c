-- Mean multiple by starting-price tier with tripled and quadrupled counts.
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
focus AS (SELECT * FROM staged WHERE is_focus_metro),
latest AS (SELECT * FROM focus WHERE month = (SELECT max(month) FROM focus)),
base AS (SELECT * FROM focus WHERE month = DATE '2012-01-31'),
mult AS (SELECT b.value AS base_value, l.value / NULLIF(b.value, 0) AS multiple FROM latest l JOIN base b ON b.zip_code = l.zip_code)
SELECT CASE WHEN base_value < 150000 THEN 'under_150k' WHEN base_value > 300000 THEN 'over_300k' ELSE 'middle' END AS tier,
       count(*) AS zips, avg(multiple) AS mean_multiple,
       count(*) FILTER (WHERE multiple >= 3) AS tripled, count(*) FILTER (WHERE multiple >= 4) AS quadrupled
FROM mult GROUP BY 1
