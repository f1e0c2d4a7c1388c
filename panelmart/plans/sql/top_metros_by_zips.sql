-- The 50 metros with the most distinct zips, ties by name.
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
sizes AS (SELECT metro, count(DISTINCT zip_code) AS zip_count FROM staged WHERE metro IS NOT NULL GROUP BY metro),
top AS (SELECT metro, zip_count, row_number() OVER (ORDER BY zip_count DESC, metro) AS size_rank FROM sizes ORDER BY zip_count DESC, metro LIMIT 50)
SELECT metro, zip_count, size_rank FROM top
