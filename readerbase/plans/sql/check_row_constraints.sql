-- Every rule of the target tables that a current feed row breaks.
WITH widths(column_name, width) AS (
    VALUES ('email', 254), ('first_name', 100), ('last_name', 100), ('user_pseudo_id', 64),
        ('event_name', 100), ('session_id', 64), ('billing_customer_id', 50), ('currency', 3),
        ('external_id', 100), ('content_id', 100), ('content_category', 50), ('advertiser_id', 100),
        ('transaction_id', 100), ('hashed_email', 64), ('address_state', 2), ('address_zip', 10)
), choices(column_name, allowed) AS (
    VALUES ('device_category', ['desktop', 'mobile', 'tablet']),
        ('page_category', ['sports', 'entertainment', 'celebrity', 'business', 'lifestyle',
            'world_news', 'opinion', 'shopping', 'us_news', 'page_six']),
        ('plan_id', ['sports_plus', 'home_delivery', 'digital_all_access']),
        ('status', ['active', 'canceled', 'past_due']),
        ('payment_method', ['credit_card', 'paypal']),
        ('platform', ['web_desktop', 'web_mobile', 'ios', 'android']),
        ('event_type', ['comment', 'like', 'share']),
        ('product_category', ['electronics', 'fashion', 'home', 'beauty', 'sports_gear', 'books',
            'travel']),
        ('age_range', ['age_18_24', 'age_25_34', 'age_35_44', 'age_45_54', 'age_55_64',
            'age_65_plus']),
        ('gender', ['m', 'f', 'non_binary', 'unknown']),
        ('income_range', ['lt_30k', 'range_30_50k', 'range_50_75k', 'range_75_100k',
            'range_100_150k', 'gt_150k']),
        ('home_ownership', ['owner', 'renter', 'unknown']),
        ('education', ['high_school', 'some_college', 'bachelors', 'graduate'])
), feed_rows AS (
    SELECT 'user_accounts' AS table_name, user_id AS row_key, email, first_name, last_name
    FROM {{current_accounts}}
    UNION BY NAME
    SELECT 'web_events' AS table_name, event_id AS row_key, user_pseudo_id, event_name, session_id,
        device_category, page_category
    FROM web_events
    UNION BY NAME
    SELECT 'subscriptions' AS table_name, subscription_id AS row_key, billing_customer_id, plan_id,
        status, currency, payment_method
    FROM {{current_subscriptions}}
    UNION BY NAME
    SELECT 'newsletter' AS table_name, record_id AS row_key, email FROM newsletter
    UNION BY NAME
    SELECT 'push_subscribers' AS table_name, subscriber_id AS row_key, external_id, platform
    FROM {{current_push_subscribers}}
    UNION BY NAME
    SELECT 'social_events' AS table_name, engagement_id AS row_key, event_type, content_id,
        content_category
    FROM social_events
    UNION BY NAME
    SELECT 'affiliate_clicks' AS table_name, click_id AS row_key, advertiser_id, product_category,
        transaction_id
    FROM affiliate_clicks
    UNION BY NAME
    SELECT 'demographics' AS table_name, demo_id AS row_key, hashed_email, age_range, gender,
        income_range, home_ownership, education, address_state, address_zip
    FROM demographics
), cells AS (
    UNPIVOT feed_rows ON COLUMNS(* EXCLUDE (table_name, row_key))
    INTO NAME column_name VALUE bad_value
)
SELECT table_name, row_key, column_name, 'width' AS rule, bad_value
FROM cells JOIN widths USING (column_name) WHERE length(bad_value) > width
UNION ALL
SELECT table_name, row_key, column_name, 'allowed_values', bad_value
FROM cells JOIN choices USING (column_name) WHERE NOT list_contains(allowed, bad_value)
UNION ALL
SELECT 'push_subscribers', subscriber_id, 'user_id', 'not_null', NULL
FROM {{current_push_subscribers}} WHERE user_id IS NULL
