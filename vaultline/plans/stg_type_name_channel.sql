-- Reference result of the job of the same name, over the raw extracts.
SELECT row_number() OVER (ORDER BY record_hash, service_type_code NULLS FIRST,
                                   service_name_code NULLS FIRST, service_channel_code NULLS FIRST)
         AS tnc_key,
       service_type_code, service_name_code, service_channel_code, record_hash
FROM (SELECT *, md5(coalesce(service_type_code, '') || coalesce(service_name_code, '')
                    || coalesce(service_channel_code, '')) AS record_hash
      FROM (SELECT service_type AS service_type_code, service_name AS service_name_code,
                   channel AS service_channel_code FROM funds_transfers
            UNION
            SELECT card_service_type, card_service_name, card_channel FROM card_transactions))
