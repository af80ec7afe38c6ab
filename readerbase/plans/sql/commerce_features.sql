-- Each reader's affiliate clicks, sales and revenue.
SELECT user_id, count(*)::INT AS total_affiliate_clicks,
    count_if(converted)::INT AS total_transactions,
    sum(ifnull(transaction_amount, 0))::DECIMAL(12, 2) AS total_revenue_generated,
    avg(converted::INT)::DECIMAL(24, 10)::DECIMAL(5, 4) AS conversion_rate,
    coalesce(total_revenue_generated / nullif(total_transactions, 0), 0)
        ::DECIMAL(24, 10)::DECIMAL(10, 2) AS avg_transaction_value,
    count(DISTINCT advertiser_id)::INT AS unique_advertisers_clicked
FROM (SELECT DISTINCT * FROM affiliate_clicks)
GROUP BY user_id
