WITH f AS (SELECT * FROM freight_records),
rule AS (
    SELECT DISTINCT numfilial, client, item FROM f JOIN branches ON upper(rtrim(client)) = upper(rtrim(nomeprocesso))
    WHERE tipo = 'rule' AND upper(rtrim(mainrule)) = 'FRETE' AND subrule = 'FRT_COR'
),
markup AS (
    SELECT num_filial, try_cast(replace(markup_correios, ',', '.') AS DOUBLE) AS percent
    FROM f WHERE tipo = 'markup' QUALIFY row_number() OVER (PARTITION BY num_filial ORDER BY registro_id DESC) = 1
),
sent AS (SELECT DISTINCT upper(rtrim(numero_objeto)) AS label, num_filial FROM f WHERE tipo = 'shipment'),
bill AS (
    SELECT upper(rtrim(numero_etiqueta)) AS label,
           try_cast(replace(replace(replace(valor_liquido, 'R$ ', ''), '.', ''), ',', '.') AS DOUBLE) AS amount
    FROM f WHERE tipo = 'postal_bill' AND data_postagem BETWEEN '2023-11-01' AND '2023-12-01'
)
SELECT num_filial, item AS descricao, sum(amount) AS total, sum(amount) * (1 + coalesce(any_value(percent), 0) / 100) AS with_markup
FROM bill JOIN sent USING (label) JOIN rule ON numfilial = num_filial LEFT JOIN markup USING (num_filial)
GROUP BY ALL
