-- The ROC area by its definition, over all pairs of a churner and a stayer.
WITH scores AS (
    SELECT 'scorecard' AS scorer, churn_probability AS score, churn_label
    FROM rule_churn_scores JOIN dim_account USING (account_id)
    UNION ALL
    SELECT 'propensity', log_odds, churn_label
    FROM churn_log_odds JOIN dim_account USING (account_id)
)
SELECT s.scorer,
       (SELECT count(*) FROM scores WHERE scorer = s.scorer AND churn_label = 1) AS positives,
       (SELECT count(*) FROM scores WHERE scorer = s.scorer AND churn_label = 0) AS negatives,
       (SELECT avg((sign(p.score - n.score) + 1) / 2)
        FROM scores p JOIN scores n USING (scorer)
        WHERE p.scorer = s.scorer AND p.churn_label = 1 AND n.churn_label = 0) AS auc
FROM (VALUES ('scorecard'), ('propensity')) s(scorer)
