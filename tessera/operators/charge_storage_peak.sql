-- November 2023 storage charge: peak day's positions per branch and type times the ARMZ/LC_PDR price, ARMZ tax.
WITH p AS (
    SELECT filial, siglarua, qtde,
           regexp_extract(datainclusao, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$',
                          ['d', 'm', 'y', 'hh', 'mi', 'ss']) AS x
    FROM wms_positions
), t AS (
    SELECT filial, siglarua, qtde, CASE WHEN x.d <> '' THEN try_strptime(
        x.y || '-' || lpad(x.m, 2, '0') || '-' || lpad(x.d, 2, '0') || ' ' || lpad(x.hh, 2, '0') || ':' ||
        lpad(x.mi, 2, '0') || ':' || lpad(x.ss, 2, '0'), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM p
), d AS (
    SELECT b.numfilial, b.codfilial, date_trunc('day', t.ts) AS dia,
           CASE upper(substr(t.siglarua, 1, 2)) WHEN 'AV' THEN 'Avaria' WHEN 'PA' THEN 'Palete'
                WHEN 'PR' THEN 'Prateleira' WHEN 'BI' THEN 'Bin' END AS tipo,
           sum(t.qtde) AS qtde
    FROM t JOIN branches b ON upper(rtrim(t.filial)) = upper(rtrim(b.codfilial))
    WHERE t.ts BETWEEN TIMESTAMP '2023-11-01' AND TIMESTAMP '2023-12-01'
    GROUP BY 1, 2, 3, 4
), peak AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY numfilial, tipo ORDER BY qtde DESC NULLS LAST, dia) AS rn
        FROM d WHERE tipo IS NOT NULL
    ) WHERE rn = 1
), rules AS (
    SELECT r.*, b.numfilial
    FROM (SELECT DISTINCT * FROM billing_rules
          WHERE upper(rtrim(mainrule)) = 'ARMZ' AND upper(rtrim(subrule)) = 'LC_PDR') r
    JOIN branches b ON upper(rtrim(r.client)) = upper(rtrim(b.nomeprocesso))
), taxes AS (
    SELECT DISTINCT b.numfilial, r.price AS imposto, r.unit AS unidadeimposto
    FROM billing_rules r JOIN branches b ON upper(rtrim(r.client)) = upper(rtrim(b.nomeprocesso))
    WHERE upper(rtrim(r.mainrule)) = 'IMPOSTO' AND upper(rtrim(r.subrule)) = 'ARMZ'
), lines AS (
    SELECT pk.*, r.mainrule, r.subrule, r.item, r.price, r.unit,
           CAST(CAST(pk.qtde AS DECIMAL(18, 0)) * coalesce(r.price, 0) AS DECIMAL(24, 8)) AS base
    FROM peak pk JOIN rules r ON pk.numfilial = r.numfilial AND upper(rtrim(r.item)) = upper(rtrim(pk.tipo))
), taxed AS (
    SELECT l.*, x.numfilial AS tax_branch, x.imposto, x.unidadeimposto,
           CASE WHEN x.numfilial IS NOT NULL THEN l.base * coalesce(x.imposto, 0) * 0.01 END AS tax
    FROM lines l LEFT JOIN taxes x ON l.numfilial = x.numfilial
)
SELECT TIMESTAMP '2024-07-01' AS dataconsulta, TIMESTAMP '2023-11-01' AS dataperiodoinicio,
       TIMESTAMP '2023-12-01' AS dataperiodofim, dia AS datapico, codfilial AS filial, numfilial AS NUM_FILIAL,
       mainrule AS regra, subrule AS subregra, item AS descricao, CAST(qtde AS BIGINT) AS quantidade,
       CAST(NULL AS DECIMAL(18, 2)) AS valortotal, price AS preco, unit AS unidade,
       CAST(round(base, 2) AS DECIMAL(18, 2)) AS valorfinal, CAST(0 AS DECIMAL(12, 6)) AS markup,
       '%' AS unidademarkup, CAST(0 AS DECIMAL(18, 2)) AS valormarkup,
       CAST(round(base, 2) AS DECIMAL(18, 2)) AS valorcommarkup, imposto, unidadeimposto,
       CAST(round(tax, 2) AS DECIMAL(18, 2)) AS valorimposto,
       CAST(round(base + tax, 2) AS DECIMAL(18, 2)) AS valorfinalcomimposto
FROM taxed
