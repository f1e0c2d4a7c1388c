-- Growth mart rows of one county in one state.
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
numbered AS (SELECT *, row_number() OVER (PARTITION BY zip_code ORDER BY month) AS nth FROM staged),
recent AS (
  SELECT late.zip_code, late.nth, sum(near.value) / count(*) AS rolling_mean
  FROM numbered late JOIN numbered near ON near.zip_code = late.zip_code AND near.nth BETWEEN late.nth - 11 AND late.nth
  GROUP BY late.zip_code, late.nth
),
growth AS (
  SELECT this.zip_code, this.state, this.metro, this.county, this.is_focus_state, this.is_focus_metro, this.month, this.value,
         year_ago.value AS prior_value, this.value / year_ago.value - 1 AS yoy_growth,
         recent.rolling_mean, this.value / opening.value AS index_vs_start
  FROM numbered this
  JOIN recent ON recent.zip_code = this.zip_code AND recent.nth = this.nth
  JOIN numbered opening ON opening.zip_code = this.zip_code AND opening.nth = 1
  LEFT JOIN numbered year_ago ON year_ago.zip_code = this.zip_code AND year_ago.nth = this.nth - 12
)
SELECT * FROM growth WHERE state = 'RX' AND county = 'Alderwick County'
