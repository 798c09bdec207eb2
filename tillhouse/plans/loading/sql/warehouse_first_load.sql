-- Sales by region and category of a warehouse built from the extracts alone.
-- Latest rows are picked by a window: DuckDB may push a join's filter below DISTINCT ON, which then keeps an older row.
WITH sales AS (
    SELECT * FROM stg_vendas QUALIFY row_number() OVER (PARTITION BY cod_venda ORDER BY dt_carga DESC) = 1
), products AS (
    SELECT * FROM stg_produto QUALIFY row_number() OVER (PARTITION BY cod_produto ORDER BY dt_carga DESC) = 1
), sellers AS (
    SELECT * FROM stg_vendedor QUALIFY row_number() OVER (PARTITION BY cod_vendedor ORDER BY dt_carga DESC) = 1
)
SELECT regiao AS regiao_vendedor, categoria, sum((qtde * valor_unitario::DECIMAL(28, 2))::DECIMAL(29, 2)) AS vendas_totais,
       sum(qtde)::BIGINT AS qtd_total, count(DISTINCT cod_produto) AS produtos_distintos,
       count(DISTINCT cod_vendedor) AS vendedores_ativos
FROM sales JOIN products USING (cod_produto) JOIN sellers USING (cod_vendedor) SEMI JOIN stg_cliente USING (cod_cliente)
WHERE qtde IS NOT NULL AND valor_unitario IS NOT NULL AND year(dt_venda) BETWEEN 2000 AND 2050
  AND regiao IS NOT NULL AND categoria IS NOT NULL
GROUP BY regiao, categoria
