-- Current values of every audited key still present, with the largest auditid as the new cursor (no cursor).
SELECT id_nps, score, dificuldade, recomenda, navegacao, entrega, atendimento, dificuldade_observacao,
       navegacao_observacao, entrega_observacao, atendimento_observacao, cod_pedidov, filial, cod_filial,
       data_criacao, (SELECT max(auditid) FROM nps_audit) AS new_cursor
FROM nps_responses WHERE id_nps IN (SELECT id_nps FROM nps_audit)
