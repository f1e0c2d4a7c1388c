-- Every header of the four wide tables classified as id, month or invalid.
WITH cols AS (
  SELECT table_name, column_name, column_index - 1 AS position FROM duckdb_columns()
  WHERE table_name IN ('zip_home_values', 'metro_sale_prices', 'metro_list_prices', 'metro_price_cuts')
)
SELECT table_name, column_name, position,
       CASE WHEN column_name IN ('region_id', 'size_rank', 'region_name', 'region_type', 'state_name', 'state', 'city', 'metro', 'county_name') THEN 'id'
            WHEN regexp_full_match(column_name, 'm_[0-9]{4}_[0-9]{2}_[0-9]{2}') AND try_strptime(column_name, 'm_%Y_%m_%d') IS NOT NULL THEN 'month'
            ELSE 'invalid' END AS role,
       CASE WHEN column_name NOT IN ('region_id', 'size_rank', 'region_name', 'region_type', 'state_name', 'state', 'city', 'metro', 'county_name')
                 AND regexp_full_match(column_name, 'm_[0-9]{4}_[0-9]{2}_[0-9]{2}') THEN try_strptime(column_name, 'm_%Y_%m_%d')::DATE END AS month
FROM cols
