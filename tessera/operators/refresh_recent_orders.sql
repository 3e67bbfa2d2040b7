-- For a run at 2023-12-01 00:00.
WITH found AS (
    SELECT client_id, fetched_at, doc_id, unnest(from_json(body,
           '{"results":[{"id":"BIGINT","status":"VARCHAR","date_created":"VARCHAR","shipping":{"id":"BIGINT"}}]}').results) AS o
    FROM marketplace_docs WHERE doc_type = 'orders_page'
), orders_now AS (
    SELECT o.id AS order_id, client_id, o.status AS status,
           try_cast(substr(o.date_created, 1, 23) AS TIMESTAMP) AS date_created, o.shipping.id AS shipment_id
    FROM found WHERE o.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY fetched_at DESC, doc_id DESC) = 1
), shipments_now AS (
    SELECT CAST(body->>'$.id' AS BIGINT) AS id, body->>'$.status' AS shipment_status,
           try_cast(substr(body->>'$.last_updated', 1, 23) AS TIMESTAMP) AS shipment_updated
    FROM marketplace_docs WHERE doc_type = 'shipment'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY shipment_updated DESC NULLS LAST,
                               CAST(body->>'$.order_id' AS BIGINT) DESC NULLS LAST, doc_id DESC) = 1
)
SELECT order_id, client_id, status, date_created, shipment_id, shipment_status, shipment_updated
FROM orders_now LEFT JOIN shipments_now ON shipment_id = id
WHERE date_created BETWEEN TIMESTAMP '2023-11-24' AND TIMESTAMP '2023-12-01'
