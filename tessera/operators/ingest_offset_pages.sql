WITH pages AS (
    SELECT client_id, fetched_at::DATE AS day, page_offset, coalesce((json(body)->>'$.paging.total')::BIGINT, 0) AS total,
           json(body)->'$.results[*].id' AS ids
    FROM marketplace_docs WHERE doc_type = 'orders_page'
),
planned AS (
    SELECT client_id, day, unnest(generate_series(0, max(total) - 1, 50)) AS page_offset FROM pages GROUP BY client_id, day HAVING max(total) > 0
),
orders AS (SELECT DISTINCT client_id, day, page_offset, unnest(ids)::VARCHAR AS id FROM pages)
SELECT client_id, day, page_offset,
       EXISTS (SELECT 1 FROM pages p WHERE (p.client_id, p.day, p.page_offset) = (l.client_id, l.day, l.page_offset)),
       (SELECT count(id) FROM orders o WHERE (o.client_id, o.day, o.page_offset) = (l.client_id, l.day, l.page_offset) AND id <> 'null')
FROM planned l
