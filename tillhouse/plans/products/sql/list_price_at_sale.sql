-- Every dated fact with the product version valid on its day.
WITH sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda,
           data_sk // 100 AS ano_mes
    FROM fato_vendas
    WHERE dt_venda IS NOT NULL
)
SELECT fato_id, p.cod_produto, dt_venda, v.produto_sk AS produto_sk_vigente, v.preco_atual AS preco_de_lista,
       (v.preco_atual::DECIMAL(19, 2) - valor_unitario)::DECIMAL(19, 2) AS desconto
FROM sales
JOIN dim_produto p USING (produto_sk)
LEFT JOIN dim_produto v
    ON v.cod_produto = p.cod_produto AND v.dt_inicio <= dt_venda AND coalesce(v.dt_fim, DATE '9999-12-31') > dt_venda
QUALIFY row_number() OVER (PARTITION BY fato_id ORDER BY v.produto_sk DESC) = 1
