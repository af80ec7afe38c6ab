-- Per prospect and week, the paywall hits at which they held no active subscription.
WITH prospects AS (
    SELECT user_id, persona_label, subscription_propensity_score
    FROM prior_store SEMI JOIN user_accounts USING (user_id)
    WHERE persona_label = 'subscription_focused' OR subscription_propensity_score >= 0.40
), hits AS (
    SELECT * FROM {{stitch_web_events}} JOIN prospects USING (user_id)
    WHERE event_id IN (SELECT event_id FROM web_events WHERE event_name = 'paywall_view')
), paid AS (
    SELECT event_id
    FROM hits JOIN subscriptions held ON held.updated_at <= event_timestamp
    GROUP BY event_id, hits.user_id, subscription_id
    HAVING arg_max(held.user_id = hits.user_id AND status = 'active', updated_at)
)
SELECT user_id, date_trunc('week', event_date)::DATE AS week_start,
    first(event_id ORDER BY event_timestamp, event_id) AS event_id,
    min(event_timestamp) AS triggered_at, count(*) AS signals,
    persona_label, subscription_propensity_score
FROM hits ANTI JOIN paid USING (event_id)
GROUP BY ALL
