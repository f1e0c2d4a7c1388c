-- All four wide tables as one long table keyed by table, region and month.
WITH z AS (UNPIVOT (SELECT DISTINCT region_id, region_name, COLUMNS('^m_') FROM zip_home_values) ON COLUMNS('^m_') INTO NAME label VALUE value),
s AS (UNPIVOT (SELECT DISTINCT region_id, region_name, COLUMNS('^m_') FROM metro_sale_prices) ON COLUMNS('^m_') INTO NAME label VALUE value),
l AS (UNPIVOT (SELECT DISTINCT region_id, region_name, COLUMNS('^m_') FROM metro_list_prices) ON COLUMNS('^m_') INTO NAME label VALUE value),
c AS (UNPIVOT (SELECT DISTINCT region_id, region_name, COLUMNS('^m_') FROM metro_price_cuts) ON COLUMNS('^m_') INTO NAME label VALUE value),
u AS (
  SELECT 'zip_home_values' AS table_name, region_id, region_name, label, value FROM z
  UNION ALL SELECT 'metro_sale_prices', region_id, region_name, label, value FROM s
  UNION ALL SELECT 'metro_list_prices', region_id, region_name, label, value FROM l
  UNION ALL SELECT 'metro_price_cuts', region_id, region_name, label, value FROM c
)
SELECT table_name, region_id, region_name, strptime(label, 'm_%Y_%m_%d')::DATE AS month, value FROM u WHERE NOT isnan(value)
