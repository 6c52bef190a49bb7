-- Reference result of the job of the same name, over the raw extracts.
SELECT DISTINCT * FROM funds_transfers
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY transaction_id)
