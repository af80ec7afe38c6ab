-- For each recipient, the five pages most read in their persona that they have not read.
WITH readers AS (
    SELECT user_id, persona_label, newsletter_count
    FROM prior_store SEMI JOIN user_accounts USING (user_id)
    WHERE persona_label IS NOT NULL
), reads AS (
    SELECT DISTINCT user_id, persona_label, split_part(page_path, '?', 1) AS page
    FROM web_events JOIN readers USING (user_id)
    WHERE split_part(page_path, '?', 1) <> ''
), chart AS (
    SELECT persona_label, page, count(*) AS persona_readers FROM reads GROUP BY ALL
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY persona_readers DESC, page)::INT AS rank,
    persona_label, page, persona_readers
FROM readers JOIN chart USING (persona_label) ANTI JOIN reads USING (user_id, page)
WHERE newsletter_count > 0
QUALIFY rank <= 5
