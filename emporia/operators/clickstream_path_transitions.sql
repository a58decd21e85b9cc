-- clickstream_path_transitions: which event follows which within a session, and after how long.
-- uses: stg_events
WITH steps AS (
    SELECT DISTINCT session_id, event_id, event_at, event_type FROM stg_events
    WHERE session_id IS NOT NULL AND event_at IS NOT NULL
), numbered AS (
    SELECT *, coalesce(event_type, '(unknown)') AS name,
           row_number() OVER (PARTITION BY session_id ORDER BY event_at, event_id, event_type NULLS FIRST) AS i
    FROM steps
), moves AS (
    SELECT coalesce(a.session_id, b.session_id) AS session_id, coalesce(a.name, '(start)') AS from_event,
           coalesce(b.name, '(end)') AS to_event, epoch_us(b.event_at) - epoch_us(a.event_at) AS micros
    FROM numbered a FULL JOIN numbered b ON a.session_id = b.session_id AND b.i = a.i + 1
)
SELECT from_event, to_event, count(*) AS transitions, count(DISTINCT session_id) AS sessions,
       avg(micros / 1e6) AS mean_seconds
FROM moves GROUP BY 1, 2
