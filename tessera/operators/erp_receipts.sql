SELECT move_id, s.numfilial, codfilial, codbarra, nota, data_movimento, data_nf, quantidade, preco, valor_total, codproduto, produto, codcor, codtamanho
FROM stock_moves s LEFT JOIN branches b ON b.numfilial = s.numfilial
WHERE data_origem = 'erp' AND tipo_operacao = 'E'
