-- The z-scores of each clusterable reader, one column per model feature.
PIVOT {{eligible_z_scores}}
ON feature IN (
    total_sessions, total_pageviews, active_days, avg_session_duration, avg_pages_per_session,
    bounce_rate, mobile_ratio, desktop_ratio, pageviews_per_session, days_since_last_visit,
    account_age_days, ratio_sports, ratio_entertainment, ratio_celebrity, ratio_shopping,
    ratio_opinion, ratio_world_news, ratio_business, ratio_lifestyle, has_subscription,
    subscription_amount, total_billing_cycles, days_until_renewal, newsletter_count, open_rate,
    click_through_rate, email_engagement_score, nl_sports_alerts, nl_morning_report,
    nl_page_six_daily, nl_celebrity_news, nl_evening_update, nl_post_opinion, total_comments,
    total_likes_given, total_shares, social_engagement_score, total_affiliate_clicks,
    total_transactions, total_revenue_generated, conversion_rate, avg_transaction_value,
    unique_advertisers_clicked, age_score, income_score, has_children
)
USING first(z)
GROUP BY user_id
