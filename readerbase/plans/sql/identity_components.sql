-- Each account's group of accounts connected through shared devices.
WITH RECURSIVE pairs AS {{identity_pairs}},
links AS (
    SELECT DISTINCT a.user_id AS near, b.user_id AS far FROM pairs a JOIN pairs b USING (user_pseudo_id)
), reach(user_id, reached) AS (
    SELECT near, far FROM links
    UNION
    SELECT user_id, far FROM reach JOIN links ON near = reached
), members AS (
    SELECT user_id, min(reached) AS component_id, count(*) AS component_users FROM reach GROUP BY ALL
), devices AS (
    SELECT component_id, count(DISTINCT user_pseudo_id) AS component_devices
    FROM members JOIN pairs USING (user_id) GROUP BY ALL
)
SELECT * FROM members JOIN devices USING (component_id)
