-- Sales and returns per product and month.
WITH sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda,
           data_sk // 100 AS ano_mes
    FROM fato_vendas
    WHERE vl_total IS NOT NULL AND dt_venda IS NOT NULL
)
SELECT cod_produto, ano_mes, coalesce(sum(qtde) FILTER (qtde > 0), 0)::BIGINT AS unidades_vendidas,
       coalesce(-sum(qtde) FILTER (qtde < 0), 0)::BIGINT AS unidades_devolvidas,
       coalesce(sum(vl_total) FILTER (qtde IS NULL OR qtde >= 0), 0) AS receita_bruta,
       receita_bruta - sum(vl_total) AS valor_devolvido,
       unidades_devolvidas / nullif(unidades_vendidas, 0) AS taxa_devolucao
FROM sales JOIN dim_produto USING (produto_sk)
GROUP BY cod_produto, ano_mes
