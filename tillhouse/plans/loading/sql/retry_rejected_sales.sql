-- Every quarantined sale, judged afresh, with its new fact if it loads.
WITH sales AS (
    SELECT DISTINCT ON (cod_venda) * EXCLUDE (motivo),
           (SELECT max(cliente_sk) FROM dim_cliente d WHERE ativo AND d.cod_cliente = q.cod_cliente) AS cliente_sk,
           (SELECT max(produto_sk) FROM dim_produto d WHERE ativo AND d.cod_produto = q.cod_produto) AS produto_sk,
           (SELECT max(vendedor_sk) FROM dim_vendedor d WHERE ativo AND d.cod_vendedor = q.cod_vendedor) AS vendedor_sk
    FROM quarentena_vendas q ORDER BY cod_venda, dt_carga DESC
), judged AS (
    SELECT *, CASE WHEN cliente_sk IS NULL THEN 'CLIENTE_DESCONHECIDO'
                   WHEN produto_sk IS NULL THEN 'PRODUTO_DESCONHECIDO'
                   WHEN vendedor_sk IS NULL THEN 'VENDEDOR_DESCONHECIDO'
                   WHEN year(dt_venda) NOT BETWEEN 2000 AND 2050 THEN 'DATA_FORA_DO_CALENDARIO'
                   WHEN qtde IS NULL THEN 'QTDE_NULA'
                   WHEN valor_unitario IS NULL THEN 'VALOR_NULO' END AS motivo
    FROM sales WHERE cod_venda NOT IN (SELECT cod_venda_origem FROM fato_vendas)
), loaded AS (
    SELECT cod_venda,
           (SELECT coalesce(max(fato_id), 0) FROM fato_vendas)
           + row_number() OVER (ORDER BY dt_carga, date_trunc('month', dt_venda), cod_venda) AS fato_id,
           strftime(dt_venda, '%Y%m%d')::INT AS data_sk, cliente_sk, produto_sk, vendedor_sk,
           (qtde * valor_unitario::DECIMAL(28, 2))::DECIMAL(29, 2) AS vl_total
    FROM judged WHERE motivo IS NULL
)
SELECT cod_venda,
       CASE WHEN motivo NOTNULL THEN 'REJEITADA' WHEN fato_id NOTNULL THEN 'CARREGADA' ELSE 'JA_CARREGADA' END AS situacao,
       motivo, loaded.* EXCLUDE (cod_venda)
FROM sales LEFT JOIN judged USING (cod_venda) LEFT JOIN loaded USING (cod_venda)
