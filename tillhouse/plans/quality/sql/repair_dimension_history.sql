-- Every version, ending where the next one starts.
WITH versions(dimensao, sk, codigo, dt_inicio, was_until, was_active) AS (
    SELECT 'Cliente', cliente_sk, cod_cliente, dt_inicio, dt_fim, ativo FROM dim_cliente
    UNION ALL SELECT 'Produto', produto_sk, cod_produto, dt_inicio, dt_fim, ativo FROM dim_produto
    UNION ALL SELECT 'Vendedor', vendedor_sk, cod_vendedor, dt_inicio, dt_fim, ativo FROM dim_vendedor
    UNION ALL SELECT 'Fornecedor', fornecedor_sk, cod_fornecedor, dt_inicio, dt_fim, ativo FROM dim_fornecedor
)
SELECT dimensao, sk, codigo, dt_inicio, dt_fim, dt_fim IS NULL AS ativo,
       dt_fim IS DISTINCT FROM was_until OR was_active != (dt_fim IS NULL) AS corrigida
FROM (SELECT *, lead(dt_inicio) OVER (PARTITION BY dimensao, codigo ORDER BY dt_inicio, sk) AS dt_fim FROM versions)
