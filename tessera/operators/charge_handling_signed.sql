WITH units AS (
    SELECT numfilial, upper(rtrim(categoria_peso)) AS class, sum(recebimento) AS recebimento, sum(expedicao) AS expedicao, sum(devolucao) AS devolucao
    FROM handling_lines WHERE periodo = '2023-11-01' GROUP BY ALL
),
long AS (
    SELECT numfilial, class, 'RECEBIMENTO' AS measure, recebimento AS n FROM units
    UNION ALL SELECT numfilial, class, 'EXPEDICAO', expedicao FROM units
    UNION ALL SELECT numfilial, class, 'DEVOLUCAO', devolucao FROM units
)
SELECT TIMESTAMP '2024-07-01', NULL, l.numfilial, mainrule, subrule, item, n::BIGINT, NULL, price, unit || ' - ' || criteria,
       round(n * coalesce(price, 0), 2)
FROM long l JOIN branches b ON b.numfilial = l.numfilial
JOIN (SELECT DISTINCT * FROM billing_rules) r ON upper(rtrim(client)) = upper(rtrim(nomeprocesso)) AND upper(rtrim(mainrule)) = 'MOV'
 AND upper(rtrim(subrule)) IN ('REC_PDR', 'EXP_PDR', 'DEV_PDR') AND upper(rtrim(item)) = measure AND upper(rtrim(criteria)) = class
