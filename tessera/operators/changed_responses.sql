-- Current scores and comments of every audited key still present (no cursor).
WITH k AS (
    SELECT id_nps, auditid FROM (
        SELECT *, row_number() OVER (PARTITION BY id_nps ORDER BY eventdate DESC, auditid DESC) AS rn FROM nps_audit
    ) WHERE rn = 1
)
SELECT r.id_nps AS ID_NPS, score AS SCORE, dificuldade AS DIFICULDADE, recomenda AS RECOMENDA,
       navegacao AS NAVEGACAO, entrega AS ENTREGA, atendimento AS ATENDIMENTO,
       dificuldade_observacao AS DIFICULDADE_OBSERVACAO, navegacao_observacao AS NAVEGACAO_OBSERVACAO,
       entrega_observacao AS ENTREGA_OBSERVACAO, atendimento_observacao AS ATENDIMENTO_OBSERVACAO,
       k.auditid AS auditId
FROM nps_responses r JOIN k ON r.id_nps = k.id_nps
