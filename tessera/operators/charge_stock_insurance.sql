WITH peak AS (
    SELECT b.numfilial, max(valorestoque) AS value, arg_min(dia, (-valorestoque, dia)) AS dia
    FROM wms_views v JOIN branches b ON upper(rtrim(v.filial)) = upper(rtrim(b.codfilial))
    WHERE visao = 'stock' AND dia BETWEEN '2023-11-01' AND '2023-12-01' AND valorestoque IS NOT NULL
    GROUP BY ALL
),
rule AS (
    SELECT DISTINCT numfilial, r.* FROM billing_rules r JOIN branches ON upper(rtrim(client)) = upper(rtrim(nomeprocesso))
)
SELECT peak.numfilial, peak.dia, value, r.price,
       floor(value * coalesce(r.price, 0) / 100 * 100 + 0.5) / 100 AS base,
       floor(value * coalesce(r.price, 0) / 100 * (1 + coalesce(t.price, 0) / 100) * 100 + 0.5) / 100 AS total
FROM peak JOIN rule r ON r.numfilial = peak.numfilial AND upper(r.mainrule) = 'ARMZ' AND upper(r.subrule) = 'SG_PDR' AND upper(rtrim(r.item)) = 'SEGURO'
LEFT JOIN (SELECT DISTINCT numfilial, item, price, unit FROM rule WHERE upper(mainrule) = 'IMPOSTO' AND upper(subrule) = 'ARMZ') t
  ON t.numfilial = peak.numfilial
