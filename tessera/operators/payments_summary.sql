-- Newest payment per (client, order, payment) by fetched_at, then doc_id.
WITH pages AS (
    SELECT doc_id, client_id, fetched_at,
           unnest(from_json(body, '{"results":[{"id":"BIGINT","payments":[{"id":"BIGINT","status":"VARCHAR","date_approved":"VARCHAR"}]}]}').results) AS o
    FROM marketplace_docs WHERE doc_type = 'orders_page'
), pays AS (
    SELECT doc_id, client_id, fetched_at, o.id AS order_id, unnest(o.payments) AS p FROM pages
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY client_id, order_id, p.id ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM pays
)
SELECT client_id AS result_client_id, order_id AS result_order_id, p.id AS result_payment_id,
       p.status AS result_payment_status,
       try_cast(substr(p.date_approved, 1, 23) AS TIMESTAMP) AS result_payment_approvation_date
FROM ranked WHERE rn = 1
