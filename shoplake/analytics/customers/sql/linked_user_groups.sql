WITH RECURSIVE sightings AS (
    SELECT user_id, 'session ' || session_id AS clue FROM clickstream
    UNION
    SELECT user_id, 'ip ' || ip FROM clickstream
), private AS (
    SELECT * FROM sightings WHERE user_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY clue) <= 10
), links AS (
    SELECT DISTINCT a.user_id AS source, b.user_id AS target FROM private a JOIN private b USING (clue)
), reached(user_id, other) AS (
    SELECT user_id, user_id FROM clickstream WHERE user_id IS NOT NULL
    UNION
    SELECT user_id, target FROM reached JOIN links ON source = other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
