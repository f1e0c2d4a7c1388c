-- Monthly benchmark with exact medians and the focus metro's peer rank.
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
zips AS (SELECT metro, count(DISTINCT zip_code) AS n FROM staged WHERE metro IS NOT NULL GROUP BY metro),
peers AS (
  SELECT one.metro FROM zips one
  LEFT JOIN zips ahead ON ahead.n > one.n OR (ahead.n = one.n AND ahead.metro < one.metro)
  GROUP BY one.metro HAVING count(ahead.metro) < 50
),
placed AS (
  SELECT metro, month, value, row_number() OVER (PARTITION BY metro, month ORDER BY value) AS place,
         count(*) OVER (PARTITION BY metro, month) AS n
  FROM staged SEMI JOIN peers USING (metro)
),
middles AS (
  SELECT metro, month, value AS metro_median, row_number() OVER (PARTITION BY metro ORDER BY month) AS nth
  FROM placed WHERE place = (n + 1) // 2
),
changes AS (
  SELECT this.metro, this.month, this.metro_median, this.metro_median / year_ago.metro_median - 1 AS metro_yoy
  FROM middles this JOIN middles year_ago ON year_ago.metro = this.metro AND year_ago.nth = this.nth - 12
),
ranked AS (
  SELECT one.metro, one.month, one.metro_median, one.metro_yoy, 1 + count(better.metro) AS yoy_rank
  FROM changes one LEFT JOIN changes better ON better.month = one.month AND better.metro_yoy > one.metro_yoy
  GROUP BY one.metro, one.month, one.metro_median, one.metro_yoy
),
cohorts AS (
  SELECT month,
         quantile_disc(value, 0.5) FILTER (WHERE is_focus_metro) AS focus_median,
         quantile_disc(value, 0.5) FILTER (WHERE is_focus_state) AS state_median,
         quantile_disc(value, 0.5) AS national_median
  FROM staged GROUP BY month
)
SELECT c.month, c.focus_median, c.state_median, c.national_median, r.metro_yoy AS focus_yoy, r.yoy_rank AS focus_rank
FROM cohorts c LEFT JOIN ranked r ON r.month = c.month AND starts_with(r.metro, 'Harlow Bay')
