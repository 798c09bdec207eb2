-- Every fact and constraint that it breaks.
WITH dim_tempo AS (
    SELECT strftime(day, '%Y%m%d')::INT AS data_sk, day::DATE AS day
    FROM generate_series(DATE '2000-01-01', DATE '2050-12-31', INTERVAL 1 DAY) t(day)
)
SELECT fato_id, 'fato_id' AS campo, 'NULO_OBRIGATORIO' AS motivo FROM fato_vendas WHERE fato_id IS NULL
UNION ALL
SELECT fato_id, 'data_sk' AS campo, 'NULO_OBRIGATORIO' AS motivo FROM fato_vendas WHERE data_sk IS NULL
UNION ALL
SELECT fato_id, 'cliente_sk' AS campo, 'NULO_OBRIGATORIO' AS motivo FROM fato_vendas WHERE cliente_sk IS NULL
UNION ALL
SELECT fato_id, 'produto_sk' AS campo, 'NULO_OBRIGATORIO' AS motivo FROM fato_vendas WHERE produto_sk IS NULL
UNION ALL
SELECT fato_id, 'vendedor_sk' AS campo, 'NULO_OBRIGATORIO' AS motivo FROM fato_vendas WHERE vendedor_sk IS NULL
UNION ALL
SELECT fato_id, 'qtde' AS campo, 'NULO_OBRIGATORIO' AS motivo FROM fato_vendas WHERE qtde IS NULL
UNION ALL
SELECT fato_id, 'valor_unitario' AS campo, 'NULO_OBRIGATORIO' AS motivo FROM fato_vendas WHERE valor_unitario IS NULL
UNION ALL
SELECT fato_id, 'cod_venda_origem' AS campo, 'NULO_OBRIGATORIO' AS motivo FROM fato_vendas WHERE cod_venda_origem IS NULL
UNION ALL
SELECT fato_id, 'cliente_sk', 'CHAVE_SEM_DIMENSAO'
FROM fato_vendas ANTI JOIN dim_cliente USING (cliente_sk) WHERE cliente_sk IS NOT NULL
UNION ALL
SELECT fato_id, 'produto_sk', 'CHAVE_SEM_DIMENSAO'
FROM fato_vendas ANTI JOIN dim_produto USING (produto_sk) WHERE produto_sk IS NOT NULL
UNION ALL
SELECT fato_id, 'vendedor_sk', 'CHAVE_SEM_DIMENSAO'
FROM fato_vendas ANTI JOIN dim_vendedor USING (vendedor_sk) WHERE vendedor_sk IS NOT NULL
UNION ALL
SELECT fato_id, 'data_sk', 'CHAVE_SEM_DIMENSAO'
FROM fato_vendas ANTI JOIN dim_tempo USING (data_sk) WHERE data_sk IS NOT NULL
UNION ALL
SELECT fato_id, 'cod_venda_origem', 'CHAVE_REPETIDA'
FROM fato_vendas QUALIFY row_number() OVER (PARTITION BY cod_venda_origem ORDER BY fato_id) > 1
UNION ALL
SELECT fato_id, 'vl_total', 'TOTAL_DIVERGENTE'
FROM fato_vendas WHERE vl_total IS DISTINCT FROM (qtde * valor_unitario::DECIMAL(28, 2))::DECIMAL(29, 2)
