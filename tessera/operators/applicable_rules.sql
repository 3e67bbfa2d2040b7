WITH pairs AS (
    SELECT client, 'GMV' AS sheet, mainidentifier AS regra, subidentifier AS subregra FROM gmv_tiers
    UNION ALL SELECT client, 'OTHER', mainrule, subrule FROM billing_rules
)
SELECT DISTINCT numfilial, sheet, upper(rtrim(regra)), upper(rtrim(subregra))
FROM pairs JOIN branches ON upper(rtrim(client)) = upper(rtrim(nomeprocesso))
