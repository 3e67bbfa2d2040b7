-- Every element of results in every orders page, with its 0-based position.
WITH pages AS (
    SELECT doc_id, client_id, fetched_at, page_offset,
           from_json(body, '{"paging":{"total":"BIGINT"},"results":[{"id":"BIGINT","status":"VARCHAR","date_created":"VARCHAR","last_updated":"VARCHAR","total_amount":"DOUBLE","seller":{"id":"BIGINT"}}]}') AS j
    FROM marketplace_docs WHERE doc_type = 'orders_page'
), occ AS (
    SELECT doc_id, client_id, fetched_at, page_offset, j.paging.total AS page_total,
           unnest(range(len(j.results))) AS position, j.results AS results
    FROM pages
)
SELECT doc_id, CAST(position AS INTEGER) AS position, client_id, fetched_at, page_offset, page_total,
       results[position + 1].id AS order_id, results[position + 1].status AS status,
       try_cast(substr(results[position + 1].date_created, 1, 23) AS TIMESTAMP) AS date_created,
       try_cast(substr(results[position + 1].last_updated, 1, 23) AS TIMESTAMP) AS last_updated,
       results[position + 1].total_amount AS total_amount, results[position + 1].seller.id AS seller_id
FROM occ
