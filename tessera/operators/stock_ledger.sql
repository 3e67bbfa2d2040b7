-- FIFO stock ledger, stated directly with one window per branch and barcode.
WITH receipts AS (
    SELECT m.move_id, m.numfilial, b.codfilial, m.codbarra, m.nota AS codnota, m.data_movimento, m.data_nf,
           m.quantidade AS quantity, m.preco AS price, m.valor_total, m.codproduto, m.produto, m.codcor,
           m.codtamanho, 'erp' AS data_origem, 1 AS src
    FROM stock_moves m LEFT JOIN branches b ON m.numfilial = b.numfilial
    WHERE m.data_origem = 'erp' AND m.tipo_operacao = 'E' AND m.numfilial IS NOT NULL
    UNION ALL
    SELECT m.move_id, b.numfilial, m.accountname, m.codbarra, m.nota, m.data_movimento, m.data_nf,
           m.quantidade, m.preco, m.valor_total, m.codproduto, m.produto, m.codcor, m.codtamanho,
           'wms_api', 0
    FROM stock_moves m JOIN branches b ON m.accountname = b.conta_api AND b.conta_ativa = 'T'
    WHERE m.data_origem = 'wms_api' AND m.tipo_operacao = 'E' AND m.nota IS NOT NULL
), lots AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY numfilial, codbarra, codnota ORDER BY src, move_id) AS rn
        FROM receipts
    ) WHERE rn = 1
), sold AS (
    SELECT numfilial, codbarra, coalesce(sum(q), 0) AS s FROM (
        SELECT numfilial, codbarra, quantidade AS q FROM stock_moves
        WHERE data_origem = 'erp' AND tipo_operacao = 'S' AND numfilial IS NOT NULL
        UNION ALL
        SELECT b.numfilial, m.codbarra, m.quantidade FROM stock_moves m
        JOIN branches b ON m.accountname = b.conta_api
        WHERE m.data_origem = 'wms_api' AND m.tipo_operacao = 'S'
    ) GROUP BY numfilial, codbarra
), ordered AS (
    SELECT l.*, coalesce(l.quantity, 0) AS q, coalesce(s.s, 0) AS s,
           coalesce(s.s, 0) - coalesce(sum(coalesce(l.quantity, 0)) OVER (
               PARTITION BY l.numfilial, l.codbarra ORDER BY l.data_movimento NULLS FIRST, l.src, l.move_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b,
           row_number() OVER (
               PARTITION BY l.numfilial, l.codbarra
               ORDER BY l.data_movimento DESC NULLS LAST, l.src DESC, l.move_id DESC) AS from_last
    FROM lots l LEFT JOIN sold s ON l.numfilial = s.numfilial AND l.codbarra = s.codbarra
)
SELECT codfilial, numfilial, codbarra, data_origem, data_movimento, data_nf, price, valor_total, codnota,
       codproduto, produto, codcor, codtamanho,
       q AS quantity, s AS total_sold_quantity, b - q AS outbound_quantity,
       CASE WHEN s <> 0 AND b > 0 THEN q ELSE 0 END AS fufilled_quantity,
       greatest(0, least(q, b)) AS consumed_quantity,
       CASE WHEN s = 0 THEN 'x' WHEN b = 0 THEN 'e' WHEN b < 0 THEN 'n' WHEN b >= q THEN 'f' ELSE 'p' END AS status,
       CASE WHEN from_last = 1 THEN 't' ELSE 'f' END AS last_nota_status
FROM ordered
