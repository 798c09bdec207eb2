-- The members whose versions do not follow one another properly.
WITH versions AS (
    SELECT 'Cliente' AS dimensao, cod_cliente AS codigo, cliente_sk AS sk, dt_inicio, dt_fim, ativo FROM dim_cliente
    UNION ALL
    SELECT 'Produto' AS dimensao, cod_produto AS codigo, produto_sk AS sk, dt_inicio, dt_fim, ativo FROM dim_produto
    UNION ALL
    SELECT 'Vendedor' AS dimensao, cod_vendedor AS codigo, vendedor_sk AS sk, dt_inicio, dt_fim, ativo FROM dim_vendedor
    UNION ALL
    SELECT 'Fornecedor' AS dimensao, cod_fornecedor AS codigo, fornecedor_sk AS sk, dt_inicio, dt_fim, ativo FROM dim_fornecedor
)
SELECT dimensao, codigo, count(*) AS versoes, count(*) FILTER (ativo) AS ativas, count(*) FILTER (dt_fim < next_start) AS lacunas,
       count(*) FILTER (next_start IS NOT NULL AND (dt_fim IS NULL OR dt_fim > next_start)) AS sobreposicoes,
       count(*) FILTER (ativo AND dt_fim IS NOT NULL OR NOT ativo AND dt_fim IS NULL OR dt_fim < dt_inicio) AS incoerentes
FROM (SELECT *, lead(dt_inicio) OVER (PARTITION BY dimensao, codigo ORDER BY dt_inicio, sk) AS next_start FROM versions)
GROUP BY dimensao, codigo
HAVING ativas != 1 OR lacunas > 0 OR sobreposicoes > 0 OR incoerentes > 0
