-- Revenue, cost and margin per supplier and quarter.
WITH sales AS (
    SELECT cod_fornecedor, vl_total, qtde * custo_unitario::DECIMAL(28, 2) AS cost,
           CASE WHEN data_sk BETWEEN 20000101 AND 20501231 THEN try_strptime(data_sk::VARCHAR, '%Y%m%d') END AS day
    FROM fato_vendas LEFT JOIN custo_produto USING (produto_sk)
    WHERE vl_total IS NOT NULL AND day IS NOT NULL
), suppliers AS (
    SELECT cod_fornecedor, nome_fornecedor FROM dim_fornecedor WHERE ativo
    QUALIFY row_number() OVER (PARTITION BY cod_fornecedor ORDER BY fornecedor_sk DESC) = 1
)
SELECT cod_fornecedor, nome_fornecedor, year(day)::INT AS ano, quarter(day)::INT AS trimestre,
       count(*) AS vendas, sum(vl_total) AS receita,
       coalesce(sum(vl_total) FILTER (cost NOTNULL), 0) AS receita_com_custo, coalesce(sum(cost), 0) AS custo,
       receita_com_custo - custo AS margem, margem::DOUBLE / nullif(receita_com_custo, 0)::DOUBLE AS taxa_margem
FROM sales LEFT JOIN suppliers USING (cod_fornecedor)
GROUP BY cod_fornecedor, nome_fornecedor, ano, trimestre
