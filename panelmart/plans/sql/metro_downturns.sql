-- Every run of a metro's median below its highest value before.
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
medians AS (SELECT metro, month, quantile_disc(value, 0.5) AS v FROM staged WHERE metro IS NOT NULL GROUP BY metro, month),
marked AS (SELECT *, max(v) OVER (PARTITION BY metro ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top FROM medians),
lows AS (SELECT * FROM marked WHERE v < top),
ends AS (
  SELECT l.metro, l.month, l.v, l.top,
         (SELECT max(m.month) FROM medians m WHERE m.metro = l.metro AND m.month < l.month AND m.v = l.top) AS peak_month,
         (SELECT min(m.month) FROM medians m WHERE m.metro = l.metro AND m.month > l.month AND m.v >= l.top) AS recovered_month
  FROM lows l
)
SELECT metro, peak_month, top AS peak_median, arg_min(month, (v, month)) AS trough_month, min(v) AS trough_median,
       min(v) / top - 1 AS depth, count(*) AS months_below, recovered_month
FROM ends GROUP BY metro, peak_month, top, recovered_month
