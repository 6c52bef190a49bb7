-- Reference result of the job of the same name, over the raw extracts.
WITH raw AS (
    SELECT 'branches' AS table_name, extract_date, branch_code AS k, to_json(b) AS row, FALSE AS bad_date FROM branches b
    UNION ALL SELECT 'industries', extract_date, industry_id, to_json(i), FALSE FROM industries i
    UNION ALL SELECT 'customers', extract_date, customer_id, to_json(c),
        (date_of_birth IS NOT NULL AND TRY_STRPTIME(date_of_birth, '%Y-%m-%d') IS NULL)
        OR (id_issue_date IS NOT NULL AND TRY_STRPTIME(id_issue_date, '%Y-%m-%d') IS NULL)
        OR (customer_open_date IS NOT NULL AND TRY_STRPTIME(customer_open_date, '%Y-%m-%d') IS NULL)
        OR NOT coalesce(regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), TRUE)
        OR NOT coalesce(regexp_full_match(id_issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), TRUE)
        OR NOT coalesce(regexp_full_match(customer_open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), TRUE)
        FROM customers c
    UNION ALL SELECT 'payment_accounts', extract_date, account_payment_id, to_json(p), FALSE FROM payment_accounts p
    UNION ALL SELECT 'deposit_accounts', extract_date, deposit_id, to_json(d), FALSE FROM deposit_accounts d
    UNION ALL SELECT 'cards', extract_date, card_id, to_json(x), FALSE FROM cards x
    UNION ALL SELECT 'collaterals', extract_date, collateral_id, to_json(x), FALSE FROM collaterals x
    UNION ALL SELECT 'securities', extract_date, security_id, to_json(x), FALSE FROM securities x
    UNION ALL SELECT 'loans', extract_date, loan_id, to_json(x), FALSE FROM loans x
    UNION ALL SELECT 'payment_dues', extract_date, pd_account_id, to_json(x), FALSE FROM payment_dues x
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, extract_date, CAST(row AS VARCHAR)) AS copy_no
    FROM raw
), early AS (
    SELECT *, CASE WHEN copy_no > 1 THEN 'repeated_row'
                   WHEN k IS NULL THEN 'null_key'
                   WHEN bad_date THEN 'bad_date' END AS early_reason
    FROM numbered
), tagged AS (
    SELECT *, CASE WHEN early_reason IS NOT NULL THEN early_reason
                   WHEN count(*) FILTER (WHERE copy_no = 1)
                          OVER (PARTITION BY table_name, extract_date, k) > 1 THEN 'conflicting_key' END AS reason
    FROM early
)
SELECT table_name, extract_date, reason, count(*) AS rows
FROM tagged WHERE reason IS NOT NULL
GROUP BY table_name, extract_date, reason
