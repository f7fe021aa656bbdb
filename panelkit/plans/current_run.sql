-- The loaded run with the latest marker time, ties to the greater run id.
SELECT DISTINCT run_id, loaded_at FROM load_runs
WHERE status = 'loaded'
ORDER BY loaded_at DESC, run_id DESC
LIMIT 1
