-- Regions, month columns, cells, empty cells and observations per wide table.
WITH z AS (SELECT DISTINCT region_id, COLUMNS('^m_') FROM zip_home_values),
s AS (SELECT DISTINCT region_id, COLUMNS('^m_') FROM metro_sale_prices),
l AS (SELECT DISTINCT region_id, COLUMNS('^m_') FROM metro_list_prices),
c AS (SELECT DISTINCT region_id, COLUMNS('^m_') FROM metro_price_cuts),
cells AS (
  SELECT 'zip_home_values' AS table_name, region_id, label, value FROM z UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS('^m_')))
  UNION ALL SELECT 'metro_sale_prices', region_id, label, value FROM s UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS('^m_')))
  UNION ALL SELECT 'metro_list_prices', region_id, label, value FROM l UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS('^m_')))
  UNION ALL SELECT 'metro_price_cuts', region_id, label, value FROM c UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS('^m_')))
),
per AS (
  SELECT table_name, count(DISTINCT region_id) AS regions, count(DISTINCT label) AS month_columns,
         count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS null_cells
  FROM cells GROUP BY table_name
)
SELECT table_name, regions, month_columns, regions * month_columns AS cells, null_cells,
       null_cells::DOUBLE / NULLIF(regions * month_columns, 0) AS null_share,
       regions * month_columns - null_cells AS observations
FROM per
