WITH shipments AS (
    SELECT client_id, doc_id, CAST(body->>'$.id' AS BIGINT) AS id,
           try_cast(substr(body->>'$.last_updated', 1, 23) AS TIMESTAMP) AS updated,
           try_cast(substr(body->>'$.shipping_option.estimated_delivery_limit.date', 1, 23) AS TIMESTAMP) AS due,
           try_cast(substr(body->>'$.status_history.date_delivered', 1, 23) AS TIMESTAMP) AS delivered
    FROM marketplace_docs WHERE doc_type = 'shipment'
), current AS (
    SELECT * FROM shipments WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, doc_id DESC) = 1
)
SELECT client_id, date_trunc('month', due)::DATE AS mes, count(*) AS envios,
       count(*) FILTER (delivered <= due) AS no_prazo, count(*) FILTER (delivered > due) AS atrasadas,
       count(*) FILTER (delivered IS NULL) AS nao_entregues,
       100.0::DOUBLE * count(*) FILTER (delivered <= due) / nullif(count(delivered), 0) AS pct_no_prazo
FROM current WHERE due IS NOT NULL GROUP BY ALL
