WITH accounts AS (SELECT client_id, min(fetched_at) AS seed_at FROM marketplace_docs WHERE doc_type = 'orders_page' GROUP BY ALL),
states AS (
    SELECT client_id, fetched_at, json(body) AS doc FROM marketplace_docs WHERE doc_type = 'seller'
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY fetched_at DESC, doc_id DESC) = 1
)
SELECT client_id, CASE WHEN s.client_id IS NULL THEN 'seed' ELSE 'history' END, coalesce(fetched_at, seed_at), doc->>'$.nickname',
       doc->>'$.seller_reputation.level_id', doc->>'$.seller_reputation.power_seller_status'
FROM accounts LEFT JOIN states s USING (client_id)
