-- November 2023 invoices with an order, of known branches, with the long-form channel label.
SELECT 'GMV' AS REGRA, num_filial AS NUM_FILIAL, TIMESTAMP '2023-11-01' AS dataperiodoinicio,
       TIMESTAMP '2023-12-01' AS dataperiodofim, id_nota AS GMV_ID_NOTA, nota AS GMV_NOTA, serie AS GMV_SERIE,
       data_nf AS GMV_DATA_NF, filial AS GMV_FILIAL, num_filial AS GMV_NUM_FILIAL, cod_pedidov AS GMV_COD_PEDIDOV,
       CASE WHEN upper(rtrim(origem_pedido)) = 'MANUAL' THEN 'GMV manual'
            WHEN upper(rtrim(origem_pedido)) = 'COPIADO' THEN 'GMV copiado'
            WHEN origem_pedido IS NULL OR upper(rtrim(origem_pedido)) IN
                 ('VTEX', 'NETSUITE', 'MAGENTO', 'WEB_SITE', ' SHOPIFY', 'WEB SITE', 'TRAY', 'FTP', 'SHOPPIFY')
                 THEN 'GMV site proprio'
            ELSE 'GMV market place' END AS GMV_BASE_CALCULO,
       valor_nota AS GMV_VALOR_NOTA, quantidade AS GMV_QUANTIDADE, nome_cliente AS GMV_NOME_CLIENTE,
       b2b_b2c AS GMV_B2B_B2C, chave_nfe AS GMV_CHAVE_NFE, cfop AS GMV_CFOP
FROM erp_invoices
WHERE pedidov IS NOT NULL AND data_nf BETWEEN TIMESTAMP '2023-11-01' AND TIMESTAMP '2023-12-01'
  AND num_filial IN (SELECT numfilial FROM branches)
