-- Each account's active subscriptions, in numbers and as a list.
SELECT a.account_id, count(subscription_id) AS held,
       coalesce(sum(mrc::DECIMAL(18, 2)), 0)::DOUBLE AS total_mrc,
       if(held > 0, coalesce(string_agg(product_id, ', ' ORDER BY product_id), ''), NULL)
           AS product_list
FROM dim_account a
LEFT JOIN fact_subscription s ON s.account_id = a.account_id AND s.status = 'active'
GROUP BY a.account_id
