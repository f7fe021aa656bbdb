-- Series-and-year keys of the active run with more than one row.
WITH active AS (
  SELECT run_id FROM load_runs WHERE status = 'loaded' ORDER BY loaded_at DESC, run_id DESC LIMIT 1
), f AS (SELECT p.* FROM panel_facts p JOIN active USING (run_id))
SELECT country_code, source_id, indicator_code, dimensions_json, year, count(*) AS row_count,
       count(DISTINCT value) AS distinct_values, count(DISTINCT f::VARCHAR) = 1 AS identical,
       (SELECT CASE WHEN count(DISTINCT run_id) = 1 THEN min(run_id) END FROM f) AS run_id
FROM f GROUP BY country_code, source_id, indicator_code, dimensions_json, year HAVING count(*) > 1
