WITH ev AS (SELECT DISTINCT * FROM load_runs),
runs AS (
    SELECT run_id, release_id, max(event_at) FILTER (WHERE event = 'started') AS started_at,
           bool_or(event = 'committed') AS committed, bool_or(event = 'failed') AS failed
    FROM ev GROUP BY ALL
),
per AS (
    SELECT release_id, bool_or(committed) AS done, count(*) AS attempts, max(started_at) AS last_started,
           arg_max(failed, (started_at, run_id)) AS last_failed
    FROM runs GROUP BY ALL
)
SELECT r.release_id, r.list_kind,
       CASE WHEN p.release_id IS NULL THEN 'never_run' WHEN p.last_failed THEN 'failed' ELSE 'interrupted' END AS reason,
       CAST(coalesce(p.attempts, 0) AS INTEGER) AS attempts, p.last_started
FROM list_releases r LEFT JOIN per p USING (release_id)
WHERE NOT coalesce(p.done, false)
