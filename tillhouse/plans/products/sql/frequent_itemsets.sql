-- Sets of three or more products in at least five baskets, by brute force.
WITH RECURSIVE sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda,
           data_sk // 100 AS ano_mes
    FROM fato_vendas
    WHERE qtde > 0 AND vendedor_sk IS NOT NULL AND dt_venda IS NOT NULL
), lines AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY cliente_sk, vendedor_sk, data_sk) AS basket, cod_produto AS item
    FROM sales JOIN dim_cliente USING (cliente_sk) JOIN dim_produto USING (produto_sk)
), bundles AS (
    SELECT basket, item AS last, item::VARCHAR AS produtos, 1 AS tamanho FROM lines
    UNION ALL
    SELECT basket, item, produtos || ',' || item, tamanho + 1
    FROM bundles JOIN lines USING (basket)
    WHERE item > last
    QUALIFY count(*) OVER (PARTITION BY produtos, item) >= 5
)
SELECT produtos, tamanho, count(*) AS cestas, count(*) / (SELECT max(basket) FROM lines) AS suporte
FROM bundles
WHERE tamanho >= 3
GROUP BY produtos, tamanho
