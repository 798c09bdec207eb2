-- The share of each dimension's rows that no fact uses.
WITH dim_tempo AS (
    SELECT strftime(day, '%Y%m%d')::INT AS data_sk, day::DATE AS day
    FROM generate_series(DATE '2000-01-01', DATE '2050-12-31', INTERVAL 1 DAY) t(day)
), links AS (
    SELECT 'Cliente' AS label, 'dim_cliente' AS tabela, 'cliente_sk' AS campo, count(*) AS checked,
           count(*) FILTER (cliente_sk NOT IN (SELECT cliente_sk FROM fato_vendas WHERE cliente_sk IS NOT NULL)) AS found
    FROM dim_cliente
    UNION ALL
    SELECT 'Produto' AS label, 'dim_produto' AS tabela, 'produto_sk' AS campo, count(*) AS checked,
           count(*) FILTER (produto_sk NOT IN (SELECT produto_sk FROM fato_vendas WHERE produto_sk IS NOT NULL)) AS found
    FROM dim_produto
    UNION ALL
    SELECT 'Vendedor' AS label, 'dim_vendedor' AS tabela, 'vendedor_sk' AS campo, count(*) AS checked,
           count(*) FILTER (vendedor_sk NOT IN (SELECT vendedor_sk FROM fato_vendas WHERE vendedor_sk IS NOT NULL)) AS found
    FROM dim_vendedor
    UNION ALL
    SELECT 'Data' AS label, 'dim_tempo' AS tabela, 'data_sk' AS campo, count(*) AS checked,
           count(*) FILTER (data_sk NOT IN (SELECT data_sk FROM fato_vendas WHERE data_sk IS NOT NULL)) AS found
    FROM dim_tempo
), graded AS (
    SELECT *, found * 10000 // greatest(checked, 1) AS hundredths, found * 10000 - hundredths * checked AS rest,
           ((hundredths + (2 * rest + hundredths % 2 > checked)::INT) * 0.01)::DECIMAL(5, 2) AS share,
           CASE WHEN found = 0 THEN 'OK'
                WHEN found * 100 <= checked * 5 THEN 'ATENÇÃO'
                ELSE 'CRÍTICO' END AS status
    FROM links
)
SELECT label AS dimensao, tabela, checked AS total_registros, found AS registros_orfaos, share AS percentual_orfaos, status
FROM graded
