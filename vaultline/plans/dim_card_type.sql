-- Reference result of the job of the same name, over the raw extracts.
WITH days AS (
    SELECT d, row_number() OVER (ORDER BY d) AS i
    FROM (SELECT DISTINCT extract_date AS d FROM branches
          UNION SELECT DISTINCT extract_date FROM customers)
),
stg_card_type AS (
    SELECT d, 'CT0' || CAST(row_number() OVER (PARTITION BY d ORDER BY card_type NULLS FIRST) AS VARCHAR)
             AS card_type_id,
           card_type AS card_description
    FROM (SELECT DISTINCT extract_date AS d, card_type FROM cards)
),
run_card_type AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_card_type p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.card_type_id = s.card_type_id AND p.card_description IS NOT DISTINCT FROM s.card_description)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.card_type_id ORDER BY days.i) AS run
    FROM stg_card_type s JOIN days ON days.d = s.d
),
dim_card_type AS (
    SELECT row_number() OVER (ORDER BY first_i, card_type_id) AS dim_card_type_id, card_type_id, card_description,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT card_type_id, run, min(i) AS first_i, max(i) AS last_i, min(card_description) AS card_description
          FROM run_card_type GROUP BY card_type_id, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_card_type AS (
    SELECT days.d, v.card_type_id AS k, v.dim_card_type_id AS sk, v.card_description
    FROM dim_card_type v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
)
SELECT dim_card_type_id, card_type_id, card_description, dtf_start_date, dtf_end_date, dtf_current_flag FROM dim_card_type
