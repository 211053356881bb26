-- Every payment with the branch that it belongs to.
SELECT
    record_id,
    CASE WHEN amount > 500 AND NOT isnan(amount) THEN 'large' ELSE 'other' END AS branch,
    account_id,
    amount
FROM payments
