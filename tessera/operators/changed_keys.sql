-- Per audited key, its newest event: latest eventdate, then highest auditid (no cursor).
SELECT id_nps, auditid, eventdate FROM (
    SELECT *, row_number() OVER (PARTITION BY id_nps ORDER BY eventdate DESC, auditid DESC) AS rn FROM nps_audit
) WHERE rn = 1
