-- Pages planned from the reported total against pages landed, per client and fetch day.
WITH pages AS (
    SELECT client_id, CAST(fetched_at AS DATE) AS fetch_day, page_offset,
           coalesce(try_cast(json_extract(body, '$.paging.total') AS BIGINT), 0) AS total,
           from_json(body, '{"results":[{"id":"BIGINT"}]}').results AS results
    FROM marketplace_docs WHERE doc_type = 'orders_page'
), totals AS (
    SELECT client_id, fetch_day, max(total) AS page_total FROM pages GROUP BY 1, 2
), landed AS (
    SELECT p.client_id, p.fetch_day, count(DISTINCT p.page_offset) AS pages_landed
    FROM pages p JOIN totals t USING (client_id, fetch_day)
    WHERE p.page_offset >= 0 AND p.page_offset % 50 = 0 AND p.page_offset < t.page_total
    GROUP BY 1, 2
), ids AS (
    SELECT client_id, fetch_day, count(DISTINCT id) AS orders_landed
    FROM (SELECT client_id, fetch_day, unnest(results).id AS id FROM pages) GROUP BY 1, 2
)
SELECT t.client_id, t.fetch_day, t.page_total,
       CAST(CASE WHEN t.page_total > 0 THEN ceil(t.page_total / 50.0) ELSE 0 END AS BIGINT) AS pages_expected,
       coalesce(l.pages_landed, 0) AS pages_landed, coalesce(i.orders_landed, 0) AS orders_landed,
       t.page_total = 0 OR (coalesce(l.pages_landed, 0) = CAST(CASE WHEN t.page_total > 0 THEN ceil(t.page_total / 50.0) ELSE 0 END AS BIGINT)
                            AND coalesce(i.orders_landed, 0) >= t.page_total) AS complete
FROM totals t LEFT JOIN landed l USING (client_id, fetch_day) LEFT JOIN ids i USING (client_id, fetch_day)
