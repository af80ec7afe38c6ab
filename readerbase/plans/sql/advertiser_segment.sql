-- Young sports readers who accept push messages and are likely enough to subscribe.
SELECT user_id, subscription_propensity_score, count(*) AS push_subscriptions
FROM prior_store JOIN {{current_push_subscribers}} USING (user_id)
WHERE persona_label = 'sports_focused' AND subscription_propensity_score >= 0.40
    AND push_opted_in AND push_is_active
    AND user_id IN (SELECT user_id FROM user_accounts)
    AND user_id IN (
        SELECT user_id FROM demographics
        WHERE match_confidence >= 0.70 AND age_range IN ('age_18_24', 'age_25_34')
    )
GROUP BY ALL
