-- Growth of each state's exact median and its rank among all states within the month.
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
  SELECT state, month, value, row_number() OVER (PARTITION BY state, month ORDER BY value) AS place,
         count(*) OVER (PARTITION BY state, month) AS n
  FROM staged
),
middles AS (
  SELECT state, month, value AS state_median, row_number() OVER (PARTITION BY state ORDER BY month) AS nth
  FROM placed WHERE place = (n + 1) // 2
),
changes AS (
  SELECT this.state, this.month, this.state_median, this.state_median / year_ago.state_median - 1 AS state_yoy
  FROM middles this JOIN middles year_ago ON year_ago.state = this.state AND year_ago.nth = this.nth - 12
)
SELECT one.state, one.month, one.state_median, one.state_yoy, 1 + count(better.state) AS yoy_rank
FROM changes one LEFT JOIN changes better ON better.month = one.month AND better.state_yoy > one.state_yoy
GROUP BY one.state, one.month, one.state_median, one.state_yoy
