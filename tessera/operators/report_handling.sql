-- November 2023 handling rows of known branches, signs, NULLs and repeats kept.
SELECT 'MOV' AS REGRA, numfilial AS NUM_FILIAL, TIMESTAMP '2023-11-01' AS dataperiodoinicio,
       TIMESTAMP '2023-12-01' AS dataperiodofim, numfilial AS MOV_NUM_FILIAL, categoria_peso AS MOV_CATEGORIA_PESO,
       cod_produto AS MOV_COD_PRODUTO, peso AS MOV_PESO, recebimento AS MOV_RECEBIMENTO, devolucao AS MOV_DEVOLUCAO,
       expedicao AS MOV_EXPEDICAO, nota AS MOV_NOTA
FROM handling_lines
WHERE periodo = TIMESTAMP '2023-11-01' AND numfilial IN (SELECT numfilial FROM branches)
