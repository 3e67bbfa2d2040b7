-- Average ticket per branch from 2023-11-01 00:00 to 2023-12-01 23:59.
WITH i AS (
    SELECT * FROM erp_invoices
    WHERE pedidov IS NOT NULL AND upper(rtrim(cancelada)) = 'F' AND tipo_faturamento IS NOT NULL
      AND upper(rtrim(tipo_faturamento)) <> 'OUTRO'
      AND data_nf BETWEEN TIMESTAMP '2023-11-01 00:00:00' AND TIMESTAMP '2023-12-01 23:59:00'
), g AS (
    SELECT num_filial,
           CAST(sum(valor_nota) FILTER (WHERE upper(rtrim(status_workflow)) IN
                ('AG. EMBARQUE', 'AG. ENTREGA', 'AG. TRANSPORTADORA', 'ENTREGUE', 'EXTRAVIADO', 'FINALIZADO',
                 'INSUCESSO', 'EM DEVOLUÇÃO')) AS DECIMAL(18, 2)) AS valorfaturado,
           count(*) FILTER (WHERE upper(rtrim(faturado)) = 'T' AND upper(rtrim(tipo_faturamento)) = 'FATURAMENTO')
               AS pedidosfaturados
    FROM i GROUP BY 1
)
SELECT num_filial, valorfaturado, pedidosfaturados,
       CASE WHEN pedidosfaturados > 0 THEN round(CAST(valorfaturado AS DECIMAL(30, 8)) / pedidosfaturados, 6) END
           AS ticket_medio
FROM g
