-- One row per ledger row and rule it fails: a null or unknown user, a null feature type, a
-- type outside 0 to 35, or a null amount.
WITH checked AS (
    SELECT l.tx_id, l.loaded_at,
           l.user_key IS NULL AS null_user,
           l.user_key IS NOT NULL AND l.user_key NOT IN (SELECT user_key FROM app_users WHERE user_key IS NOT NULL)
               AS unknown_user,
           l.feature_type IS NULL AS null_feature,
           l.feature_type IS NOT NULL AND (l.feature_type < 0 OR l.feature_type > 35) AS unknown_feature,
           l.amount IS NULL AS null_amount
    FROM ledger_entries l
)
SELECT tx_id, loaded_at, 'null_user' AS rule FROM checked WHERE null_user
UNION ALL SELECT tx_id, loaded_at, 'unknown_user' FROM checked WHERE unknown_user
UNION ALL SELECT tx_id, loaded_at, 'null_feature' FROM checked WHERE null_feature
UNION ALL SELECT tx_id, loaded_at, 'unknown_feature' FROM checked WHERE unknown_feature
UNION ALL SELECT tx_id, loaded_at, 'null_amount' FROM checked WHERE null_amount
