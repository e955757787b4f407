-- The fixed propensity, without its drawn label.
SELECT account_id,
       (-190 + 55 * least(unpaid_ct, 3) + if(degraded, 110, 0) + if(mean_csat <= 2.5, 100, 0)
        + if(cancel_ct > 0, 160, 0) + if(tenure_months < 6, 80, 0) - if(tenure_months > 48, 60, 0)
        + if(autopay, 0, 40) + if(credit_class = 'B', 30, 0) + if(credit_class = 'C', 70, 0)) / 100
           AS log_odds,
       1 / (1 + exp(-log_odds)) AS probability
FROM account_facts
