-- Trend statistics per series of the active run; series with two rows for one year are left out.
WITH active AS (
  SELECT run_id FROM load_runs WHERE status = 'loaded' ORDER BY loaded_at DESC, run_id DESC LIMIT 1
), f AS (SELECT p.* FROM panel_facts p JOIN active USING (run_id)),
bad AS (
  SELECT DISTINCT country_code, source_id, indicator_code, dimensions_json FROM f
  GROUP BY country_code, source_id, indicator_code, dimensions_json, year HAVING count(*) > 1
), pts AS (
  SELECT * REPLACE (CASE WHEN year IS NOT NULL THEN value END AS value)
  FROM f ANTI JOIN bad USING (country_code, source_id, indicator_code, dimensions_json)
),
agg AS (
  SELECT country_code, source_id, indicator_code, dimensions_json, count(value) AS n, count(*) AS rows_,
         min(year) FILTER (WHERE value IS NOT NULL) AS y0, max(year) FILTER (WHERE value IS NOT NULL) AS y1,
         arg_min(value, year) FILTER (WHERE value IS NOT NULL) AS v0,
         arg_max(value, year) FILTER (WHERE value IS NOT NULL) AS v1
  FROM pts GROUP BY ALL
)
SELECT country_code, source_id, indicator_code, dimensions_json, y0 AS first_year, y1 AS last_year,
       v0 AS first_value, v1 AS last_value, n AS observed_count,
       CASE WHEN n = 0 THEN rows_ ELSE y1 - y0 + 1 - n END AS missing_count,
       CASE WHEN n >= 2 THEN v1 - v0 END AS absolute_change,
       CASE WHEN n >= 2 AND v0 <> 0 THEN (v1 - v0) / abs(v0) * 100 END AS percent_change,
       CASE WHEN n >= 2 THEN (v1 - v0) / (y1 - y0) END AS average_annual_change,
       CASE WHEN n >= 2 AND v0 > 0 AND v1 >= 0 THEN (pow(v1 / v0, 1.0 / (y1 - y0)) - 1) * 100 END AS cagr_percent
FROM agg
