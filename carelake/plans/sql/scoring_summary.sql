-- Accounts and churn rate overall, per band and per recommendation.
WITH members(section, label, account_id) AS (
    SELECT 'all', 'all', NULL
    UNION ALL SELECT 'all', 'all', account_id FROM rule_churn_scores
    UNION ALL SELECT 'risk_band', risk_band, account_id FROM rule_churn_scores
    UNION ALL SELECT 'recommendation', recommended_product_id, account_id
              FROM crosssell_recommendations
)
SELECT section, label, count(account_id) AS accounts,
       count(*) FILTER (churn_label IN (0, 1)) AS labelled,
       (2000 * count(*) FILTER (churn_label = 1) + labelled) // nullif(2 * labelled, 0) / 1000
           AS churn_rate
FROM members LEFT JOIN dim_account USING (account_id)
GROUP BY section, label
