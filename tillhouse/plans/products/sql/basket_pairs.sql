-- Pairs of products in at least three baskets, by brute force.
WITH sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda,
           data_sk // 100 AS ano_mes
    FROM fato_vendas
    WHERE qtde > 0 AND vendedor_sk IS NOT NULL AND dt_venda IS NOT NULL
), lines AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY cliente_sk, vendedor_sk, data_sk) AS basket, cod_produto AS item
    FROM sales JOIN dim_cliente USING (cliente_sk) JOIN dim_produto USING (produto_sk)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS support FROM lines
)
SELECT a.item AS cod_produto_a, b.item AS cod_produto_b, count(*) AS cestas, cestas / a.support AS confianca_ab,
       cestas / b.support AS confianca_ba, confianca_ab / (b.support / (SELECT max(basket) FROM lines)) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.support, b.support
HAVING count(*) >= 3
