WITH asked AS (SELECT DISTINCT tipo, chave FROM api_log WHERE papel = 'request' AND trim(chave) NOT IN ('', 'None')),
replies AS (SELECT *, coalesce(status_code IN (503, 504), true) AS busy FROM api_log WHERE papel = 'reply'),
answers AS (
    SELECT tipo, chave, status_code, recebido_em, corpo FROM replies WHERE NOT busy
    QUALIFY row_number() OVER (PARTITION BY tipo, chave ORDER BY recebido_em DESC NULLS LAST, log_id DESC) = 1
),
tries AS (SELECT tipo, chave, count(*) FILTER (busy) AS busy_replies FROM replies GROUP BY ALL)
SELECT tipo, chave, status_code, recebido_em, corpo, coalesce(busy_replies, 0),
       CASE WHEN busy_replies IS NULL THEN 'fetch' WHEN a.tipo IS NULL THEN 'retry' WHEN status_code = 200 THEN 'keep' ELSE 'give up' END
FROM asked LEFT JOIN answers a USING (tipo, chave) LEFT JOIN tries USING (tipo, chave)
