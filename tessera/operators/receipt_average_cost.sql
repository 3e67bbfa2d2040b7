-- Each ERP receipt's move id with the highest-ordem running average cost of its product on or before its movement.
WITH r AS (SELECT * FROM stock_moves WHERE data_origem = 'erp' AND tipo_operacao = 'E'),
h AS (
    SELECT codproduto, data_movimento AS data_custo, row_number() OVER w AS ordem,
           CASE WHEN sum(quantidade) OVER wr <> 0 THEN
                round(CAST(sum(CAST(valor_total AS DECIMAL(28, 2))) OVER wr AS DOUBLE) / sum(quantidade) OVER wr, 4)
           END AS custo_medio
    FROM r
    WHERE codproduto IS NOT NULL AND data_movimento IS NOT NULL AND quantidade IS NOT NULL AND valor_total IS NOT NULL
    WINDOW w AS (PARTITION BY codproduto ORDER BY data_movimento, move_id),
           wr AS (PARTITION BY codproduto ORDER BY data_movimento, move_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), m AS (
    SELECT r.move_id, (SELECT h.custo_medio FROM h WHERE h.codproduto = r.codproduto AND h.data_custo <= r.data_movimento
                       ORDER BY h.ordem DESC LIMIT 1) AS c
    FROM r
)
SELECT move_id, coalesce(round_even(c, 2), 0) AS custo_medio FROM m
