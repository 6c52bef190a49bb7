-- Reference result of the job of the same name, over the raw extracts.
SELECT row_number() OVER (ORDER BY customer_id) AS surrogate_id, customer_id, name, segment_code,
       marital_status, income_level, branch_code, DATE '2026-03-02' AS dtf_start_date,
       CAST(NULL AS DATE) AS dtf_end_date, 'Y' AS dtf_current_flag
FROM (SELECT DISTINCT customer_id, trim(name, ' ') AS name, segment_code, marital_status,
                      income_level, branch_code
      FROM customers
      WHERE extract_date = DATE '2026-03-02' AND customer_id IS NOT NULL)
