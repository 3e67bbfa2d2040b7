-- November 2023 invoices with an order: count, value and positive value per branch and channel.
SELECT num_filial, canal, count(*) AS notas, CAST(sum(valor_nota) AS DECIMAL(18, 2)) AS valor,
       CAST(sum(valor_nota) FILTER (WHERE valor_nota > 0) AS DECIMAL(18, 2)) AS valor_positivo
FROM (
    SELECT num_filial, valor_nota,
           CASE WHEN upper(rtrim(origem_pedido)) = 'MANUAL' THEN 'MANUAL'
            WHEN upper(rtrim(origem_pedido)) = 'COPIADO' THEN 'COPIADO'
            WHEN origem_pedido IS NULL OR upper(rtrim(origem_pedido)) IN
                 ('VTEX', 'NETSUITE', 'MAGENTO', 'WEB_SITE', ' SHOPIFY', 'WEB SITE', 'TRAY', 'FTP', 'SHOPPIFY') THEN 'SP'
            ELSE 'MP' END AS canal
    FROM erp_invoices
    WHERE pedidov IS NOT NULL AND data_nf BETWEEN TIMESTAMP '2023-11-01' AND TIMESTAMP '2023-12-01'
)
GROUP BY 1, 2
