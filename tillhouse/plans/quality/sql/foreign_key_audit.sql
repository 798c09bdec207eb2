-- The key values that point nowhere.
WITH dim_tempo AS (
    SELECT strftime(day, '%Y%m%d')::INT AS data_sk, day::DATE AS day
    FROM generate_series(DATE '2000-01-01', DATE '2050-12-31', INTERVAL 1 DAY) t(day)
)
SELECT 'FK_FATO_DIM_CLIENTE' AS restricao, 'cliente_sk' AS coluna, 'dim_cliente' AS tabela_referenciada,
       cliente_sk::BIGINT AS valor, count(*) AS violacoes
FROM fato_vendas ANTI JOIN dim_cliente USING (cliente_sk) WHERE cliente_sk IS NOT NULL GROUP BY cliente_sk
UNION ALL
SELECT 'FK_FATO_DIM_PRODUTO' AS restricao, 'produto_sk' AS coluna, 'dim_produto' AS tabela_referenciada,
       produto_sk::BIGINT AS valor, count(*) AS violacoes
FROM fato_vendas ANTI JOIN dim_produto USING (produto_sk) WHERE produto_sk IS NOT NULL GROUP BY produto_sk
UNION ALL
SELECT 'FK_FATO_DIM_VENDEDOR' AS restricao, 'vendedor_sk' AS coluna, 'dim_vendedor' AS tabela_referenciada,
       vendedor_sk::BIGINT AS valor, count(*) AS violacoes
FROM fato_vendas ANTI JOIN dim_vendedor USING (vendedor_sk) WHERE vendedor_sk IS NOT NULL GROUP BY vendedor_sk
UNION ALL
SELECT 'FK_FATO_DIM_TEMPO' AS restricao, 'data_sk' AS coluna, 'dim_tempo' AS tabela_referenciada,
       data_sk::BIGINT AS valor, count(*) AS violacoes
FROM fato_vendas ANTI JOIN dim_tempo USING (data_sk) WHERE data_sk IS NOT NULL GROUP BY data_sk
