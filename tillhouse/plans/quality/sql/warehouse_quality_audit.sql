-- The checks of the fact that find something.
WITH dim_tempo AS (
    SELECT strftime(day, '%Y%m%d')::INT AS data_sk, day::DATE AS day
    FROM generate_series(DATE '2000-01-01', DATE '2050-12-31', INTERVAL 1 DAY) t(day)
), links AS (
    SELECT 'SEM_VENDA' AS verificacao, 'Cliente' AS label, 'dim_cliente' AS tabela, 'cliente_sk' AS campo, count(*) AS checked,
           count(*) FILTER (cliente_sk NOT IN (SELECT cliente_sk FROM fato_vendas WHERE cliente_sk IS NOT NULL)) AS found
    FROM dim_cliente
    UNION ALL
    SELECT 'SEM_VENDA' AS verificacao, 'Produto' AS label, 'dim_produto' AS tabela, 'produto_sk' AS campo, count(*) AS checked,
           count(*) FILTER (produto_sk NOT IN (SELECT produto_sk FROM fato_vendas WHERE produto_sk IS NOT NULL)) AS found
    FROM dim_produto
    UNION ALL
    SELECT 'SEM_VENDA' AS verificacao, 'Vendedor' AS label, 'dim_vendedor' AS tabela, 'vendedor_sk' AS campo, count(*) AS checked,
           count(*) FILTER (vendedor_sk NOT IN (SELECT vendedor_sk FROM fato_vendas WHERE vendedor_sk IS NOT NULL)) AS found
    FROM dim_vendedor
    UNION ALL
    SELECT 'SEM_VENDA' AS verificacao, 'Data' AS label, 'dim_tempo' AS tabela, 'data_sk' AS campo, count(*) AS checked,
           count(*) FILTER (data_sk NOT IN (SELECT data_sk FROM fato_vendas WHERE data_sk IS NOT NULL)) AS found
    FROM dim_tempo
    UNION ALL
    SELECT 'SEM_DIMENSAO', 'Cliente' AS label, 'dim_cliente' AS tabela, 'cliente_sk' AS campo, count(cliente_sk) AS checked,
           count(cliente_sk) FILTER (cliente_sk NOT IN (SELECT cliente_sk FROM dim_cliente)) AS found
    FROM fato_vendas
    UNION ALL
    SELECT 'SEM_DIMENSAO', 'Produto' AS label, 'dim_produto' AS tabela, 'produto_sk' AS campo, count(produto_sk) AS checked,
           count(produto_sk) FILTER (produto_sk NOT IN (SELECT produto_sk FROM dim_produto)) AS found
    FROM fato_vendas
    UNION ALL
    SELECT 'SEM_DIMENSAO', 'Vendedor' AS label, 'dim_vendedor' AS tabela, 'vendedor_sk' AS campo, count(vendedor_sk) AS checked,
           count(vendedor_sk) FILTER (vendedor_sk NOT IN (SELECT vendedor_sk FROM dim_vendedor)) AS found
    FROM fato_vendas
    UNION ALL
    SELECT 'SEM_DIMENSAO', 'Data' AS label, 'dim_tempo' AS tabela, 'data_sk' AS campo, count(data_sk) AS checked,
           count(data_sk) FILTER (data_sk NOT IN (SELECT data_sk FROM dim_tempo)) AS found
    FROM fato_vendas
), graded AS (
    SELECT *, found * 10000 // greatest(checked, 1) AS hundredths, found * 10000 - hundredths * checked AS rest,
           ((hundredths + (2 * rest + hundredths % 2 > checked)::INT) * 0.01)::DECIMAL(5, 2) AS share,
           CASE WHEN found = 0 THEN 'OK'
                WHEN found * 100 <= checked * if(verificacao = 'SEM_VENDA', 5, 1) THEN 'ATENÇÃO'
                ELSE 'CRÍTICO' END AS status
    FROM links
), counts AS (
    SELECT 'NULOS', 'fato_id', count(*) FROM fato_vendas WHERE fato_id IS NULL
    UNION ALL
    SELECT 'NULOS', 'data_sk', count(*) FROM fato_vendas WHERE data_sk IS NULL
    UNION ALL
    SELECT 'NULOS', 'cliente_sk', count(*) FROM fato_vendas WHERE cliente_sk IS NULL
    UNION ALL
    SELECT 'NULOS', 'produto_sk', count(*) FROM fato_vendas WHERE produto_sk IS NULL
    UNION ALL
    SELECT 'NULOS', 'vendedor_sk', count(*) FROM fato_vendas WHERE vendedor_sk IS NULL
    UNION ALL
    SELECT 'NULOS', 'qtde', count(*) FROM fato_vendas WHERE qtde IS NULL
    UNION ALL
    SELECT 'NULOS', 'valor_unitario', count(*) FROM fato_vendas WHERE valor_unitario IS NULL
    UNION ALL
    SELECT 'NULOS', 'vl_total', count(*) FROM fato_vendas WHERE vl_total IS NULL
    UNION ALL
    SELECT 'NULOS', 'cod_venda_origem', count(*) FROM fato_vendas WHERE cod_venda_origem IS NULL
    UNION ALL
    SELECT 'NEGATIVOS', 'qtde', count(*) FROM fato_vendas WHERE qtde < 0
    UNION ALL
    SELECT 'NEGATIVOS', 'valor_unitario', count(*) FROM fato_vendas WHERE valor_unitario < 0
    UNION ALL
    SELECT 'NEGATIVOS', 'vl_total', count(*) FROM fato_vendas WHERE vl_total < 0
    UNION ALL
    SELECT 'DATA_INVALIDA', 'data_sk', count(data_sk) FROM fato_vendas
    WHERE data_sk NOT BETWEEN 19000101 AND 21001231 OR try_strptime(data_sk::VARCHAR, '%Y%m%d') IS NULL
)
SELECT verificacao, campo, found AS ocorrencias, share AS percentual, status FROM graded WHERE found > 0
UNION ALL
SELECT *, NULL, 'INCONSISTENTE' FROM counts t(verificacao, campo, found) WHERE found > 0
