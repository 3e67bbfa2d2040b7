SELECT r.*, numfilial, nomeprocesso, codfilial, nomefilialvtex
FROM (SELECT DISTINCT client, mainrule, subrule, item, criteria, price, unit, obs FROM billing_rules) r
LEFT JOIN branches ON upper(rtrim(client)) = upper(rtrim(nomeprocesso))
