-- Removes the amounts above four times the mean, one recursion step at a time.
WITH RECURSIVE purchases AS (
    SELECT account_id, round(amount * 100)::HUGEINT AS cents
    FROM payments
    WHERE account_id IS NOT NULL AND isfinite(amount) AND amount > 0
),
trimmed AS (
    SELECT account_id, count(*) AS kept, sum(cents) AS total, 0 AS trims
    FROM purchases
    GROUP BY account_id
    UNION ALL
    SELECT account_id, count(*), sum(cents), trims + 1
    FROM trimmed
    JOIN purchases USING (account_id)
    WHERE cents * kept <= 4 * total
    GROUP BY account_id, kept, trims
    HAVING count(*) < kept
)
SELECT
    account_id,
    min(trimmed.kept) AS kept,
    max(trimmed.kept) - min(trimmed.kept) AS removed,
    max(trims) AS rounds,
    4 * min(total) / min(trimmed.kept) / 100 AS large_above
FROM trimmed
GROUP BY account_id
