-- November 2023 daily positions per branch pivoted by storage type, with a NULL-as-zero total.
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
), typed AS (
    SELECT b.numfilial, b.codfilial, date_trunc('day', t.ts) AS dia, t.qtde,
           CASE upper(substr(t.siglarua, 1, 2)) WHEN 'AV' THEN 'Avaria' WHEN 'PA' THEN 'Palete'
                WHEN 'PR' THEN 'Prateleira' WHEN 'BI' THEN 'Bin' END AS tipo
    FROM t JOIN branches b ON upper(rtrim(t.filial)) = upper(rtrim(b.codfilial))
    WHERE t.ts BETWEEN TIMESTAMP '2023-11-01' AND TIMESTAMP '2023-12-01'
), g AS (
    SELECT numfilial, codfilial, dia,
           sum(qtde) FILTER (WHERE tipo = 'Avaria') AS av, sum(qtde) FILTER (WHERE tipo = 'Palete') AS pa,
           sum(qtde) FILTER (WHERE tipo = 'Prateleira') AS pr, sum(qtde) FILTER (WHERE tipo = 'Bin') AS bi
    FROM typed GROUP BY 1, 2, 3
)
SELECT 'ARMZ' AS REGRA, numfilial AS NUM_FILIAL, TIMESTAMP '2023-11-01' AS dataperiodoinicio,
       TIMESTAMP '2023-12-01' AS dataperiodofim, dia AS ARMZ_DATA_INCLUSAO, codfilial AS ARMZ_FILIAL,
       CAST(av AS BIGINT) AS ARMZ_AVARIA, CAST(pa AS BIGINT) AS ARMZ_PALETE, CAST(pr AS BIGINT) AS ARMZ_PRATELEIRA,
       CAST(bi AS BIGINT) AS ARMZ_BIN,
       CAST(coalesce(av, 0) + coalesce(pa, 0) + coalesce(pr, 0) + coalesce(bi, 0) AS BIGINT) AS ARMZ_TOTAL
FROM g
