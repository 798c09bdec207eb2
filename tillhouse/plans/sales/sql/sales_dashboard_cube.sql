-- Measures for every subset of month, region and category.
WITH sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda,
           data_sk // 100 AS ano_mes
    FROM fato_vendas
    WHERE vl_total IS NOT NULL AND dt_venda IS NOT NULL
)
SELECT grouping(ano_mes, regiao, categoria)::INT AS nivel, ano_mes, regiao, categoria, count(*) AS vendas,
       sum(vl_total) AS receita, coalesce(sum(qtde), 0)::BIGINT AS unidades, avg(vl_total)::DOUBLE AS ticket_medio,
       count(DISTINCT cod_cliente) AS clientes
FROM sales
LEFT JOIN dim_cliente c USING (cliente_sk)
LEFT JOIN dim_produto p USING (produto_sk)
LEFT JOIN dim_vendedor v USING (vendedor_sk)
GROUP BY CUBE (ano_mes, regiao, categoria)
HAVING count(*) > 0
