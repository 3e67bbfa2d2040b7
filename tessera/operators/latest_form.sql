-- Per client (case and trailing blanks ignored), the highest-id form dated in November 2023 (both ends included).
SELECT id, cliente, mes, id_sac, n_hrx, id_cadprod, n_cadprod, id_sab, n_sabqnt, id_invmensal, n_invmensal, id_estornos
FROM (
    SELECT *, row_number() OVER (PARTITION BY upper(rtrim(cliente)) ORDER BY id DESC) AS rn
    FROM forms WHERE mes BETWEEN TIMESTAMP '2023-11-01' AND TIMESTAMP '2023-12-01'
) WHERE rn = 1
