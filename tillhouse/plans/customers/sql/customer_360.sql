-- Every customer's details and purchase history.
WITH purchases AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda,
           data_sk // 100 AS ano_mes
    FROM fato_vendas
    WHERE vl_total > 0 AND dt_venda IS NOT NULL
), bought AS (
    SELECT cod_cliente, cod_produto, categoria, dt_venda, vl_total
    FROM purchases JOIN dim_cliente USING (cliente_sk) LEFT JOIN dim_produto USING (produto_sk)
), favourites AS (
    SELECT cod_cliente, categoria AS categoria_favorita
    FROM bought
    WHERE categoria IS NOT NULL
    GROUP BY cod_cliente, categoria
    QUALIFY row_number() OVER (PARTITION BY cod_cliente ORDER BY sum(vl_total) DESC, categoria) = 1
)
SELECT cod_cliente, nome, email, min(dt_venda) AS primeira_compra, max(dt_venda) AS ultima_compra,
       count(DISTINCT dt_venda) AS dias_de_compra, coalesce(sum(vl_total), 0) AS receita,
       count(DISTINCT cod_produto) AS produtos, categoria_favorita
FROM (SELECT DISTINCT ON (cod_cliente) * FROM dim_cliente ORDER BY cod_cliente, cliente_sk DESC)
LEFT JOIN bought USING (cod_cliente)
LEFT JOIN favourites USING (cod_cliente)
GROUP BY ALL
