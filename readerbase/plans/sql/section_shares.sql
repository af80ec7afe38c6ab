-- The share in each section of each reader's `hits`, which the enclosing statement defines.
WITH sections AS (
    SELECT user_id, page_category = 'sports' AS ratio_sports,
        page_category = 'entertainment' AS ratio_entertainment,
        page_category = 'celebrity' AS ratio_celebrity, page_category = 'shopping' AS ratio_shopping,
        page_category = 'opinion' AS ratio_opinion, page_category = 'world_news' AS ratio_world_news,
        page_category = 'business' AS ratio_business, page_category = 'lifestyle' AS ratio_lifestyle
    FROM hits WHERE user_id IS NOT NULL
)
SELECT user_id, avg(coalesce(COLUMNS('^ratio_')::INT, 0))::DECIMAL(24, 10)::DECIMAL(5, 4)
FROM sections
GROUP BY user_id
