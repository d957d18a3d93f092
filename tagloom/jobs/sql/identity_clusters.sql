-- uses: log_identity_stream
WITH RECURSIVE links AS (
    SELECT DISTINCT try_cast(regexp_extract(uid, '^-?\d+$') AS BIGINT) AS account, mid
    FROM log_identity_stream
    WHERE account <> -1
), private AS (
    SELECT * FROM links WHERE mid <> '' QUALIFY count(*) OVER (PARTITION BY mid) <= 5
), connected(uid, other) AS (
    SELECT account, account FROM links
    UNION
    SELECT uid, b.account
    FROM connected JOIN private a ON a.account = other JOIN private b ON b.mid = a.mid
)
SELECT uid, min(other) AS cluster_id, count(DISTINCT other) AS users, count(DISTINCT mid) AS devices
FROM connected LEFT JOIN private ON account = other
GROUP BY uid
