-- Reference result of the job of the same name, over the raw extracts.
SELECT level_code, count(*) AS occurrences
FROM branches
WHERE level_code IS NOT NULL AND level_code NOT IN (1, 2)
GROUP BY level_code
