SELECT filial, date_trunc('month', data_criacao)::DATE AS mes, count(*) AS respostas,
       count(*) FILTER (score >= 9) AS promotores, count(*) FILTER (score IN (7, 8)) AS neutros,
       count(*) FILTER (score <= 6) AS detratores,
       100.0::DOUBLE * (count(*) FILTER (score >= 9) - count(*) FILTER (score <= 6)) / count(*) AS nps
FROM nps_responses WHERE score BETWEEN 0 AND 10 GROUP BY ALL
