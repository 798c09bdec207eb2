-- The ten lowest unused keys of each dimension.
WITH dim_tempo AS (
    SELECT strftime(day, '%Y%m%d')::INT AS data_sk, day::DATE AS day
    FROM generate_series(DATE '2000-01-01', DATE '2050-12-31', INTERVAL 1 DAY) t(day)
)
(SELECT 'Cliente' AS dimensao, cliente_sk AS sk, cod_cliente AS codigo, nome AS nome, dt_inicio, ativo
 FROM dim_cliente ANTI JOIN fato_vendas USING (cliente_sk) ORDER BY sk LIMIT 10)
UNION ALL
(SELECT 'Produto' AS dimensao, produto_sk AS sk, cod_produto AS codigo, descricao AS nome, dt_inicio, ativo
 FROM dim_produto ANTI JOIN fato_vendas USING (produto_sk) ORDER BY sk LIMIT 10)
UNION ALL
(SELECT 'Vendedor' AS dimensao, vendedor_sk AS sk, cod_vendedor AS codigo, nome AS nome, dt_inicio, ativo
 FROM dim_vendedor ANTI JOIN fato_vendas USING (vendedor_sk) ORDER BY sk LIMIT 10)
UNION ALL
(SELECT 'Data', data_sk, NULL, NULL, NULL, NULL FROM dim_tempo ANTI JOIN fato_vendas USING (data_sk) ORDER BY data_sk LIMIT 10)
