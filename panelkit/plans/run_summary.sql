-- Scope of the active run.
WITH active AS (
  SELECT run_id, loaded_at FROM load_runs WHERE status = 'loaded' ORDER BY loaded_at DESC, run_id DESC LIMIT 1
), f AS (SELECT p.* FROM panel_facts p JOIN active USING (run_id))
SELECT a.run_id, a.loaded_at,
       (SELECT count(DISTINCT country_code) FROM f) AS country_count,
       (SELECT count(*) FROM (SELECT DISTINCT source_id, indicator_code FROM f)) AS indicator_count,
       (SELECT count(year) FROM f) AS observation_count,
       (SELECT min(year) FROM f) AS start_year,
       (SELECT max(year) FROM f) AS end_year,
       (SELECT coalesce(list_sort(list(DISTINCT source_id)), []) FROM f) AS source_ids
FROM active a
