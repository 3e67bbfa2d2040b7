-- Each seller document's level with its fetch time; identical rows once.
SELECT DISTINCT client_id AS result_client_id, fetched_at AS result_date,
       json_extract_string(body, '$.seller_reputation.level_id') AS result_level_id
FROM marketplace_docs WHERE doc_type = 'seller'
