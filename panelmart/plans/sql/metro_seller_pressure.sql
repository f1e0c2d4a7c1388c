-- Metro value growth beside the sale-to-list ratio and price-cut gap of the metro series.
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
sale AS (UNPIVOT (SELECT DISTINCT region_id, region_name, region_type, state_name, COLUMNS('^m_') FROM metro_sale_prices) ON COLUMNS('^m_') INTO NAME label VALUE value),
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
),
placed AS (
  SELECT metro, month, value, row_number() OVER (PARTITION BY metro, month ORDER BY value) AS place,
         count(*) OVER (PARTITION BY metro, month) AS n
  FROM staged WHERE metro IS NOT NULL
),
middles AS (
  SELECT metro, month, value AS metro_median, row_number() OVER (PARTITION BY metro ORDER BY month) AS nth
  FROM placed WHERE place = (n + 1) // 2
),
spelled AS (
  SELECT DISTINCT metro, CASE WHEN contains(metro, ',') THEN regexp_replace(metro, '^([^-]*)-.*(,[^,]*)$', '\1\2')
                              ELSE split_part(metro, '-', 1) END AS short_name
  FROM middles
),
pairs AS (
  SELECT metro, CASE WHEN metro IN (SELECT metro FROM spread) THEN metro ELSE short_name END AS metro_name FROM spelled
)
SELECT m.metro, p.metro_name, m.month, m.metro_median, m.metro_median / y.metro_median - 1 AS metro_yoy,
       s.sale_to_list_ratio, s.price_cut_share, (s.price_cut_share - nation.price_cut_share) * 100 AS cut_gap_pp
FROM middles m JOIN pairs p ON p.metro = m.metro
JOIN spread s ON s.metro = p.metro_name AND s.month = m.month
LEFT JOIN middles y ON y.metro = m.metro AND y.nth = m.nth - 12
LEFT JOIN spread nation ON nation.metro = 'Nationwide' AND nation.month = m.month
