-- Long metro panels of the three measures.
WITH sale AS (UNPIVOT (SELECT DISTINCT region_id, region_name, region_type, state_name, COLUMNS('^m_') FROM metro_sale_prices) ON COLUMNS('^m_') INTO NAME label VALUE value),
lst AS (UNPIVOT (SELECT DISTINCT region_id, region_name, region_type, state_name, COLUMNS('^m_') FROM metro_list_prices) ON COLUMNS('^m_') INTO NAME label VALUE value),
cuts AS (UNPIVOT (SELECT DISTINCT region_id, region_name, region_type, state_name, COLUMNS('^m_') FROM metro_price_cuts) ON COLUMNS('^m_') INTO NAME label VALUE value),
metro_long AS (
  SELECT 'median_sale_price' AS measure, region_name AS metro, region_type, state_name AS state, strptime(label, 'm_%Y_%m_%d')::DATE AS month, value FROM sale WHERE NOT isnan(value)
  UNION ALL
  SELECT 'median_list_price', region_name, region_type, state_name, strptime(label, 'm_%Y_%m_%d')::DATE, value FROM lst WHERE NOT isnan(value)
  UNION ALL
  SELECT 'price_cut_share', region_name, region_type, state_name, strptime(label, 'm_%Y_%m_%d')::DATE, value FROM cuts WHERE NOT isnan(value)
),
aligned AS (
  SELECT metro, month,
         max(value) FILTER (WHERE measure = 'median_sale_price') AS median_sale_price,
         max(value) FILTER (WHERE measure = 'median_list_price') AS median_list_price,
         max(value) FILTER (WHERE measure = 'price_cut_share') AS price_cut_share
  FROM metro_long GROUP BY metro, month
),
spread AS (
  SELECT metro, month, median_sale_price, median_list_price, price_cut_share,
         median_sale_price / NULLIF(median_list_price, 0) AS sale_to_list_ratio
  FROM aligned
)
SELECT measure, metro, region_type, state, month, value FROM metro_long
