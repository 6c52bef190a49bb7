-- Reference result of the job of the same name, over the raw extracts.
WITH days AS (
    SELECT d, row_number() OVER (ORDER BY d) AS i
    FROM (SELECT DISTINCT extract_date AS d FROM branches
          UNION SELECT DISTINCT extract_date FROM customers)
),
stg_pa_law AS (
    SELECT DISTINCT extract_date AS d, account_payment_id, customer_id, account_status, opening_branch,
           open_date, updated_at
    FROM payment_accounts WHERE account_payment_id IS NOT NULL
),
run_pa_law AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_pa_law p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.account_payment_id = s.account_payment_id AND p.customer_id IS NOT DISTINCT FROM s.customer_id AND p.account_status IS NOT DISTINCT FROM s.account_status AND p.opening_branch IS NOT DISTINCT FROM s.opening_branch AND p.open_date IS NOT DISTINCT FROM s.open_date AND p.updated_at IS NOT DISTINCT FROM s.updated_at)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.account_payment_id ORDER BY days.i) AS run
    FROM stg_pa_law s JOIN days ON days.d = s.d
),
dim_pa_law AS (
    SELECT row_number() OVER (ORDER BY first_i, account_payment_id) AS surrogate_id, account_payment_id, customer_id, account_status, opening_branch, open_date, updated_at,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT account_payment_id, run, min(i) AS first_i, max(i) AS last_i, min(customer_id) AS customer_id, min(account_status) AS account_status, min(opening_branch) AS opening_branch, min(open_date) AS open_date, min(updated_at) AS updated_at
          FROM run_pa_law GROUP BY account_payment_id, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_pa_law AS (
    SELECT days.d, v.account_payment_id AS k, v.surrogate_id AS sk
    FROM dim_pa_law v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
)
SELECT surrogate_id, account_payment_id, customer_id, account_status, opening_branch, open_date, updated_at, dtf_start_date, dtf_end_date, dtf_current_flag FROM dim_pa_law
