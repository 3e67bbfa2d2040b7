-- November 2023 platform fee: one line per branch and VTEX/AA_FIXO rule at its price, VTEX tax.
WITH rules AS (
    SELECT r.*, b.numfilial
    FROM (SELECT DISTINCT * FROM billing_rules
          WHERE upper(rtrim(mainrule)) = 'VTEX' AND upper(rtrim(subrule)) = 'AA_FIXO') r
    JOIN branches b ON upper(rtrim(r.client)) = upper(rtrim(b.nomeprocesso))
), taxes AS (
    SELECT DISTINCT b.numfilial, r.price AS imposto, r.unit AS unidadeimposto
    FROM billing_rules r JOIN branches b ON upper(rtrim(r.client)) = upper(rtrim(b.nomeprocesso))
    WHERE upper(rtrim(r.mainrule)) = 'IMPOSTO' AND upper(rtrim(r.subrule)) = 'VTEX'
), taxed AS (
    SELECT l.*, CAST(coalesce(l.price, 0) AS DECIMAL(24, 8)) AS base, x.imposto, x.unidadeimposto,
           CASE WHEN x.numfilial IS NOT NULL THEN CAST(coalesce(l.price, 0) AS DECIMAL(24, 8)) * coalesce(x.imposto, 0) * 0.01 END AS tax
    FROM rules l LEFT JOIN taxes x ON l.numfilial = x.numfilial
)
SELECT TIMESTAMP '2024-07-01' AS dataconsulta, TIMESTAMP '2023-11-01' AS dataperiodoinicio,
       TIMESTAMP '2023-12-01' AS dataperiodofim, CAST(NULL AS TIMESTAMP) AS datapico, client AS filial,
       numfilial AS NUM_FILIAL, mainrule AS regra, subrule AS subregra, item AS descricao,
       CAST(NULL AS BIGINT) AS quantidade, CAST(NULL AS DECIMAL(18, 2)) AS valortotal, price AS preco, unit AS unidade,
       CAST(round(base, 2) AS DECIMAL(18, 2)) AS valorfinal, CAST(0 AS DECIMAL(12, 6)) AS markup,
       '%' AS unidademarkup, CAST(0 AS DECIMAL(18, 2)) AS valormarkup,
       CAST(round(base, 2) AS DECIMAL(18, 2)) AS valorcommarkup, imposto, unidadeimposto,
       CAST(round(tax, 2) AS DECIMAL(18, 2)) AS valorimposto,
       CAST(round(base + tax, 2) AS DECIMAL(18, 2)) AS valorfinalcomimposto
FROM taxed
