SELECT 'nps_emailNps', TIMESTAMP '2024-07-01', 'respostas_nps', count(*), 'auditId', (SELECT max(auditid) FROM nps_audit)
FROM nps_responses WHERE id_nps IN (SELECT id_nps FROM nps_audit)
