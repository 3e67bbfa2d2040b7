WITH m AS (
    SELECT b.numfilial, codbarra, tipo_operacao, quantidade, preco, data_movimento, move_id
    FROM stock_moves s JOIN branches b
      ON (data_origem = 'erp' AND s.numfilial = b.numfilial)
      OR (data_origem = 'wms_api' AND conta_ativa = 'T' AND conta_api = accountname)
    WHERE data_movimento IS NOT NULL AND quantidade IS NOT NULL
),
days AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS dia),
calendar AS (
    SELECT numfilial, dia FROM days JOIN (SELECT numfilial, min(data_movimento)::DATE AS first FROM m GROUP BY ALL) ON dia >= first
),
products AS (SELECT numfilial, codbarra, min(data_movimento)::DATE AS since FROM m GROUP BY ALL),
changes AS (
    SELECT numfilial, codbarra, data_movimento::DATE AS dia,
           sum(CASE tipo_operacao WHEN 'E' THEN quantidade WHEN 'S' THEN -quantidade ELSE 0 END) AS change,
           arg_max(preco, (data_movimento, move_id)) FILTER (tipo_operacao = 'E' AND preco IS NOT NULL) AS price
    FROM m GROUP BY ALL
),
balances AS (
    SELECT c.numfilial, c.dia, codbarra, sum(change) OVER w AS balance,
           coalesce(last_value(price IGNORE NULLS) OVER w, 0)::DOUBLE AS price
    FROM calendar c JOIN products USING (numfilial) LEFT JOIN changes USING (numfilial, codbarra, dia)
    WHERE c.dia >= since
    WINDOW w AS (PARTITION BY c.numfilial, codbarra ORDER BY c.dia)
)
SELECT numfilial, dia, count(*) FILTER (balance >= 0.001) AS skus, coalesce(sum(balance) FILTER (balance >= 0.001), 0) AS pecas,
       coalesce(sum(balance * price) FILTER (balance >= 0.001), 0) AS valor
FROM balances GROUP BY ALL
