-- Dense rank (largest first), mean and median of each metric's 2020 values; conflicting series left out.
WITH active AS (
  SELECT run_id FROM load_runs WHERE status = 'loaded' ORDER BY loaded_at DESC, run_id DESC LIMIT 1
), f AS (SELECT p.* FROM panel_facts p JOIN active USING (run_id)),
bad AS (
  SELECT DISTINCT country_code, source_id, indicator_code, dimensions_json FROM f
  GROUP BY country_code, source_id, indicator_code, dimensions_json, year HAVING count(*) > 1
), pts AS (
  SELECT * FROM f ANTI JOIN bad USING (country_code, source_id, indicator_code, dimensions_json)
  WHERE year = 2020 AND value IS NOT NULL
), stats AS (
  SELECT source_id, indicator_code, dimensions_json, avg(value) AS mean_value, median(value) AS median_value
  FROM pts GROUP BY ALL
)
SELECT p.source_id, p.indicator_code, p.dimensions_json, p.country_code, p.value,
       CAST(dense_rank() OVER (PARTITION BY p.source_id, p.indicator_code, p.dimensions_json ORDER BY p.value DESC) AS INTEGER) AS rank,
       s.mean_value, s.median_value, p.value - s.mean_value AS difference_from_mean,
       p.value - s.median_value AS difference_from_median,
       CASE WHEN s.median_value <> 0 THEN (p.value - s.median_value) / abs(s.median_value) * 100 END AS percent_difference_from_median
FROM pts p JOIN stats s USING (source_id, indicator_code, dimensions_json)
