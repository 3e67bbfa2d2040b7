-- Order, branch number and creation date of every audited key still present (no cursor).
WITH k AS (
    SELECT id_nps, auditid FROM (
        SELECT *, row_number() OVER (PARTITION BY id_nps ORDER BY eventdate DESC, auditid DESC) AS rn FROM nps_audit
    ) WHERE rn = 1
)
SELECT r.id_nps AS ID_NPS, cod_pedidov AS COD_PEDIDOV, CAST(filial AS BIGINT) AS NUM_FILIAL,
       CAST(NULL AS VARCHAR) AS FILIAL, cod_filial AS COD_FILIAL, data_criacao AS DATA_CRIACAO, k.auditid AS auditId
FROM nps_responses r JOIN k ON r.id_nps = k.id_nps
