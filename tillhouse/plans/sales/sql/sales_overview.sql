-- The sales in one line.
WITH sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda
    FROM fato_vendas
    WHERE vl_total IS NOT NULL
)
SELECT count(*) AS registros, min(year(dt_venda))::SMALLINT AS ano_inicial, max(year(dt_venda))::SMALLINT AS ano_final,
       count(DISTINCT categoria) AS categorias, count(DISTINCT cliente_sk) AS clientes, count(DISTINCT vendedor_sk) AS vendedores
FROM sales LEFT JOIN dim_produto USING (produto_sk)
