-- Sales channel of every invoice from its order origin.
SELECT id_nota, num_filial, origem_pedido,
       CASE WHEN upper(rtrim(origem_pedido)) = 'MANUAL' THEN 'MANUAL'
            WHEN upper(rtrim(origem_pedido)) = 'COPIADO' THEN 'COPIADO'
            WHEN origem_pedido IS NULL OR upper(rtrim(origem_pedido)) IN
                 ('VTEX', 'NETSUITE', 'MAGENTO', 'WEB_SITE', ' SHOPIFY', 'WEB SITE', 'TRAY', 'FTP', 'SHOPPIFY') THEN 'SP'
            ELSE 'MP' END AS canal
FROM erp_invoices
