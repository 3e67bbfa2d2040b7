WITH f AS (SELECT * FROM freight_records),
rule AS (
    SELECT DISTINCT numfilial, client, item FROM f JOIN branches ON upper(rtrim(client)) = upper(rtrim(nomeprocesso))
    WHERE tipo = 'rule' AND upper(rtrim(mainrule)) = 'FRETE' AND subrule = 'FRT_CTE'
),
markup AS (
    SELECT num_filial, try_cast(replace(markup_transportadora, ',', '.') AS DOUBLE) AS percent
    FROM f WHERE tipo = 'markup' QUALIFY row_number() OVER (PARTITION BY num_filial ORDER BY registro_id DESC) = 1
),
freight AS (
    SELECT i.num_filial, upper(c.aplicamarkup) AS flag, sum(w.valor_prestacao)::DOUBLE AS total
    FROM f w JOIN erp_invoices i USING (chave_nfe)
    LEFT JOIN f c ON c.tipo = 'carrier' AND c.cnpj_transportadora = w.cnpj_emitente
    WHERE w.tipo = 'waybill' AND i.data_nf BETWEEN '2023-11-01' AND '2023-12-01'
    GROUP BY ALL
),
merged AS (
    SELECT num_filial, CASE WHEN flag IN ('S', 'N') THEN flag ELSE 'vazio' END AS flag, sum(total) AS total FROM freight GROUP BY ALL
)
SELECT num_filial, item || ' markup ' || flag AS descricao, total,
       total * (1 + CASE flag WHEN 'S' THEN percent ELSE 0 END / 100) AS with_markup
FROM merged JOIN rule ON numfilial = num_filial LEFT JOIN markup USING (num_filial)
