"""DuckDB SQL for the image sink audits. Queries that decode images have no SQL equivalent."""

SINK_MISMATCHES = """
    WITH logged AS (SELECT path, count(*) AS n, max(processed_at) AS last FROM image_metadata GROUP BY path),
    stored AS (SELECT path, count(*) AS n FROM image_vectors GROUP BY path),
    paths AS (
        SELECT path FROM logged UNION SELECT path FROM stored
        UNION SELECT path FROM image_files WHERE ends_with(path, '.jpg'))
    SELECT path,
        CASE WHEN modification_time IS NULL THEN 'file_gone'
            WHEN logged.n IS NULL AND stored.n IS NULL THEN 'never_ingested'
            WHEN stored.n IS NULL THEN 'vector_missing'
            WHEN logged.n IS NULL THEN 'log_missing'
            WHEN modification_time > last THEN 'stale'
            WHEN stored.n > 1 THEN 'vector_repeated'
            ELSE 'ok' END AS status,
        coalesce(logged.n, 0) AS n_logged, coalesce(stored.n, 0) AS n_vectors
    FROM paths LEFT JOIN image_files USING (path) LEFT JOIN logged USING (path) LEFT JOIN stored USING (path)"""

PATH_HISTORY = """
    SELECT path, min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at,
        count(DISTINCT processed_at) AS n_runs
    FROM image_metadata GROUP BY path"""

PATH_CHANGES_PER_RUN = """
    WITH entries AS (SELECT DISTINCT path, processed_at FROM image_metadata),
    runs AS (
        SELECT processed_at, count(*) AS n_rows, count(DISTINCT path) AS n_paths,
            lag(processed_at) OVER (ORDER BY processed_at) AS previous
        FROM image_metadata GROUP BY processed_at)
    SELECT processed_at, n_rows, n_paths,
        (SELECT count(*) FROM entries now WHERE now.processed_at = runs.processed_at AND NOT EXISTS (
            SELECT 1 FROM entries old WHERE old.processed_at = runs.previous AND old.path = now.path)) AS n_gained,
        (SELECT count(*) FROM entries old WHERE old.processed_at = runs.previous AND NOT EXISTS (
            SELECT 1 FROM entries now WHERE now.processed_at = runs.processed_at AND old.path = now.path)) AS n_lost
    FROM runs"""
