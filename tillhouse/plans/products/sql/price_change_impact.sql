-- Units and revenue in the 28 days before and from each change of list price.
WITH sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda,
           data_sk // 100 AS ano_mes
    FROM fato_vendas
    WHERE vl_total IS NOT NULL AND dt_venda IS NOT NULL
), changes AS (
    SELECT produto_sk, cod_produto, dt_inicio AS dt_mudanca,
           lag(preco_atual) OVER (PARTITION BY cod_produto ORDER BY dt_inicio, produto_sk) AS preco_anterior,
           preco_atual AS preco_novo
    FROM dim_produto
    QUALIFY preco_anterior != preco_novo
)
SELECT c.*,
       coalesce(sum(qtde) FILTER (dt_venda < dt_mudanca), 0)::BIGINT AS unidades_antes,
       coalesce(sum(qtde) FILTER (dt_venda >= dt_mudanca), 0)::BIGINT AS unidades_depois,
       coalesce(sum(vl_total) FILTER (dt_venda < dt_mudanca), 0) AS receita_antes,
       coalesce(sum(vl_total) FILTER (dt_venda >= dt_mudanca), 0) AS receita_depois
FROM changes c
LEFT JOIN (FROM sales JOIN dim_produto USING (produto_sk)) s
    ON s.cod_produto = c.cod_produto AND dt_venda BETWEEN dt_mudanca - 28 AND dt_mudanca + 27
GROUP BY ALL
