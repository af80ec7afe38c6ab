-- The first cold-start rule that holds for each stored reader.
SELECT user_id, total_sessions < 5 AS is_cold_start,
    list_position([ratio_sports > 0.5, ratio_celebrity + ratio_entertainment > 0.5, has_subscription,
        newsletter_count > 0, true], true) AS priority,
    ['sports_cold_start', 'celebrity_cold_start', 'subscription_cold_start', 'newsletter_cold_start',
        'new_user'][priority] AS cold_label
FROM prior_store
