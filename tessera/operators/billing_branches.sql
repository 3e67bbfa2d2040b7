-- Distinct billable branches with ERP code, client name and ERP name.
SELECT DISTINCT codfilial AS codfilialmill, nomeprocesso, numfilial, nomefilial AS nomefilialmill FROM branches
