-- Core and outer focus-metro counties below their peak so far, or falling, per month.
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
  SELECT state, county, month, value, row_number() OVER (PARTITION BY state, county, month ORDER BY value) AS place,
         count(*) OVER (PARTITION BY state, county, month) AS n
  FROM staged WHERE is_focus_metro
),
middles AS (
  SELECT state, county, month, value AS county_median, row_number() OVER (PARTITION BY state, county ORDER BY month) AS nth
  FROM placed WHERE place = (n + 1) // 2
),
series AS (
  SELECT this.state, this.county, this.month, this.county_median, year_ago.county_median AS before
  FROM middles this LEFT JOIN middles year_ago
    ON year_ago.state = this.state AND year_ago.county = this.county AND year_ago.nth = this.nth - 12
  WHERE this.county IS NOT NULL
),
judged AS (
  SELECT s.month, coalesce(s.state = 'RX' AND s.county IN (SELECT county FROM core_counties), FALSE) AS is_core_county,
         coalesce(s.county_median < s.before, FALSE) AS is_falling,
         EXISTS (SELECT 1 FROM series e WHERE e.state = s.state AND e.county = s.county AND e.month < s.month
                 AND e.county_median > s.county_median) AS is_below
  FROM series s
)
SELECT month, is_core_county, count(*) AS counties, count(*) FILTER (is_below) AS below_peak, count(*) FILTER (is_falling) AS falling
FROM judged GROUP BY month, is_core_county
