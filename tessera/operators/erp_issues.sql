SELECT numfilial, codbarra, sum(quantidade) FROM stock_moves
WHERE data_origem = 'erp' AND tipo_operacao = 'S' AND numfilial IS NOT NULL GROUP BY ALL
