-- Nulls and repeats of every declared key. The empty grouping set keeps an empty table's row.
WITH key_values AS (
    SELECT 'stg_cliente', 'cod_cliente', cod_cliente, grouping(cod_cliente), count(*)
    FROM stg_cliente GROUP BY GROUPING SETS ((cod_cliente), ())
    UNION ALL
    SELECT 'stg_produto', 'cod_produto', cod_produto, grouping(cod_produto), count(*)
    FROM stg_produto GROUP BY GROUPING SETS ((cod_produto), ())
    UNION ALL
    SELECT 'stg_vendedor', 'cod_vendedor', cod_vendedor, grouping(cod_vendedor), count(*)
    FROM stg_vendedor GROUP BY GROUPING SETS ((cod_vendedor), ())
    UNION ALL
    SELECT 'stg_fornecedor', 'cod_fornecedor', cod_fornecedor, grouping(cod_fornecedor), count(*)
    FROM stg_fornecedor GROUP BY GROUPING SETS ((cod_fornecedor), ())
    UNION ALL
    SELECT 'stg_vendas', 'cod_venda', cod_venda, grouping(cod_venda), count(*)
    FROM stg_vendas GROUP BY GROUPING SETS ((cod_venda), ())
    UNION ALL
    SELECT 'dim_cliente', 'cliente_sk', cliente_sk, grouping(cliente_sk), count(*)
    FROM dim_cliente GROUP BY GROUPING SETS ((cliente_sk), ())
    UNION ALL
    SELECT 'dim_produto', 'produto_sk', produto_sk, grouping(produto_sk), count(*)
    FROM dim_produto GROUP BY GROUPING SETS ((produto_sk), ())
    UNION ALL
    SELECT 'dim_vendedor', 'vendedor_sk', vendedor_sk, grouping(vendedor_sk), count(*)
    FROM dim_vendedor GROUP BY GROUPING SETS ((vendedor_sk), ())
    UNION ALL
    SELECT 'dim_fornecedor', 'fornecedor_sk', fornecedor_sk, grouping(fornecedor_sk), count(*)
    FROM dim_fornecedor GROUP BY GROUPING SETS ((fornecedor_sk), ())
    UNION ALL
    SELECT 'dim_cliente', 'cod_cliente,dt_fim', cod_cliente, grouping(cod_cliente), count(*)
    FROM dim_cliente GROUP BY GROUPING SETS ((cod_cliente, dt_fim), ())
    UNION ALL
    SELECT 'dim_produto', 'cod_produto,dt_fim', cod_produto, grouping(cod_produto), count(*)
    FROM dim_produto GROUP BY GROUPING SETS ((cod_produto, dt_fim), ())
    UNION ALL
    SELECT 'dim_vendedor', 'cod_vendedor,dt_fim', cod_vendedor, grouping(cod_vendedor), count(*)
    FROM dim_vendedor GROUP BY GROUPING SETS ((cod_vendedor, dt_fim), ())
    UNION ALL
    SELECT 'dim_fornecedor', 'cod_fornecedor,dt_fim', cod_fornecedor, grouping(cod_fornecedor), count(*)
    FROM dim_fornecedor GROUP BY GROUPING SETS ((cod_fornecedor, dt_fim), ())
    UNION ALL
    SELECT 'fato_vendas', 'fato_id', fato_id, grouping(fato_id), count(*)
    FROM fato_vendas GROUP BY GROUPING SETS ((fato_id), ())
    UNION ALL
    SELECT 'fato_vendas', 'cod_venda_origem', cod_venda_origem, grouping(cod_venda_origem), count(*)
    FROM fato_vendas GROUP BY GROUPING SETS ((cod_venda_origem), ())
    UNION ALL
    SELECT 'etl_log', 'log_id', log_id, grouping(log_id), count(*)
    FROM etl_log GROUP BY GROUPING SETS ((log_id), ())
)
SELECT tabela, chave, max(copies) AS linhas, coalesce(sum(copies) FILTER (level = 0 AND head IS NULL), 0)::BIGINT AS chaves_nulas,
       count(*) FILTER (level = 0 AND copies > 1) AS chaves_repetidas, max(copies) - count(*) FILTER (level = 0) AS linhas_excedentes
FROM key_values t(tabela, chave, head, level, copies)
GROUP BY tabela, chave
