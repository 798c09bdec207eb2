-- The share of the fact's keys that match no dimension row.
WITH dim_tempo AS (
    SELECT strftime(day, '%Y%m%d')::INT AS data_sk, day::DATE AS day
    FROM generate_series(DATE '2000-01-01', DATE '2050-12-31', INTERVAL 1 DAY) t(day)
), links AS (
    SELECT 'Cliente' AS label, 'dim_cliente' AS tabela, 'cliente_sk' AS campo, count(cliente_sk) AS checked,
           count(cliente_sk) FILTER (cliente_sk NOT IN (SELECT cliente_sk FROM dim_cliente)) AS found
    FROM fato_vendas
    UNION ALL
    SELECT 'Produto' AS label, 'dim_produto' AS tabela, 'produto_sk' AS campo, count(produto_sk) AS checked,
           count(produto_sk) FILTER (produto_sk NOT IN (SELECT produto_sk FROM dim_produto)) AS found
    FROM fato_vendas
    UNION ALL
    SELECT 'Vendedor' AS label, 'dim_vendedor' AS tabela, 'vendedor_sk' AS campo, count(vendedor_sk) AS checked,
           count(vendedor_sk) FILTER (vendedor_sk NOT IN (SELECT vendedor_sk FROM dim_vendedor)) AS found
    FROM fato_vendas
    UNION ALL
    SELECT 'Data' AS label, 'dim_tempo' AS tabela, 'data_sk' AS campo, count(data_sk) AS checked,
           count(data_sk) FILTER (data_sk NOT IN (SELECT data_sk FROM dim_tempo)) AS found
    FROM fato_vendas
), graded AS (
    SELECT *, found * 10000 // greatest(checked, 1) AS hundredths, found * 10000 - hundredths * checked AS rest,
           ((hundredths + (2 * rest + hundredths % 2 > checked)::INT) * 0.01)::DECIMAL(5, 2) AS share,
           CASE WHEN found = 0 THEN 'OK'
                WHEN found * 100 <= checked * 1 THEN 'ATENÇÃO'
                ELSE 'CRÍTICO' END AS status
    FROM links
)
SELECT label AS dimensao, campo AS chave_fato, checked AS total_fato, found AS sem_dimensao, share AS percentual_sem_dim, status
FROM graded
