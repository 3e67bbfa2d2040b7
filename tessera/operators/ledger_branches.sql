SELECT numfilial, codfilial
FROM (SELECT DISTINCT numfilial FROM stock_moves
      WHERE data_origem = 'erp' AND tipo_operacao = 'E' AND numfilial IS NOT NULL AND nota IS NOT NULL)
LEFT JOIN branches USING (numfilial)
