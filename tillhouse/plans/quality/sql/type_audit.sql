-- Values of the dump that do not read as expected. The dump has no vl_total.
WITH expected AS (
    FROM (VALUES ('cod_venda', 'int'), ('cod_cliente', 'int'), ('cod_produto', 'int'), ('cod_vendedor', 'int'),
                 ('dt_venda', 'date'), ('qtde', 'numeric'), ('valor_unitario', 'numeric')) t(campo, tipo_esperado)
), texts AS (
    SELECT campo, trim(raw, ' ') AS text
    FROM dump_vendas
    UNPIVOT (raw FOR campo IN (cod_venda, cod_cliente, cod_produto, cod_vendedor, dt_venda, qtde, valor_unitario))
), wrong AS (
    FROM texts JOIN expected USING (campo)
    WHERE NOT CASE tipo_esperado
        WHEN 'date' THEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         AND text >= '0001' AND try_cast(text AS DATE) IS NOT NULL
        ELSE regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND (tipo_esperado = 'numeric' OR '.' NOT IN text) END
)
SELECT campo, tipo_esperado, 'string' AS tipo_sql, if(count(text) = 0, 'OK', 'INCONSISTENTE') AS status,
       count(text) AS inconsistencias
FROM expected LEFT JOIN wrong USING (campo, tipo_esperado)
GROUP BY campo, tipo_esperado
UNION ALL
SELECT 'vl_total', 'numeric', 'N/A', 'COLUNA_NAO_ENCONTRADA', 0
