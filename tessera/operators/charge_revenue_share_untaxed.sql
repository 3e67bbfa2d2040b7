WITH live AS (
    SELECT upper(rtrim(accounthostname)) AS account, sum(totalvalue) AS total FROM storefront_orders
    WHERE invoiceddate BETWEEN '2023-11-01' AND '2023-12-01' AND lower(rtrim(status)) IN
          ('invoiced', 'handling', 'ready-for-handling', 'payment-approved', 'window-to-cancel', 'start-handling')
    GROUP BY ALL
)
SELECT TIMESTAMP '2024-07-01', client, numfilial, mainrule, subrule, item, NULL, total, price, unit, round(total * coalesce(price, 0) / 100, 2)
FROM (SELECT DISTINCT * FROM billing_rules) r JOIN branches ON upper(rtrim(client)) = upper(rtrim(nomeprocesso))
JOIN live ON account = upper(rtrim(client))
WHERE upper(rtrim(mainrule)) = 'VTEX' AND upper(rtrim(subrule)) = 'VTX_PDR'
