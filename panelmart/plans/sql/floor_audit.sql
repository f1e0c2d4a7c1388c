-- Rows at or below the floor and their share of all panel rows.
WITH dedup AS (SELECT DISTINCT region_id, region_name, state, metro, county_name, COLUMNS('^m_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM zip_home_values),
cells AS (UNPIVOT dedup ON COLUMNS('^m_[0-9]{4}_[0-9]{2}_[0-9]{2}$') INTO NAME label VALUE value),
panel AS (
  SELECT CASE WHEN length(region_name) < 5 THEN lpad(region_name, 5, '0') ELSE region_name END AS zip_code,
         state, metro, county_name AS county,
         strptime(label, 'm_%Y_%m_%d')::DATE AS month, value
  FROM cells WHERE NOT isnan(value)
)
SELECT 10000.0::DOUBLE AS floor, count(*) AS total_rows, count(*) FILTER (WHERE value <= 10000) AS dropped_rows,
       (count(*) FILTER (WHERE value <= 10000))::DOUBLE / NULLIF(count(*), 0) AS drop_share
FROM panel
