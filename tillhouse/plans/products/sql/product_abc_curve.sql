-- Products by their part in the revenue of the year before 2024-06-01.
WITH sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda,
           data_sk // 100 AS ano_mes
    FROM fato_vendas
    WHERE vl_total IS NOT NULL AND dt_venda IS NOT NULL
), ranked AS (
    SELECT cod_produto, sum(vl_total) AS receita, row_number() OVER best_first AS posicao,
           sum(sum(vl_total)) OVER best_first AS running, sum(sum(vl_total)) OVER () AS total
    FROM sales JOIN dim_produto USING (produto_sk)
    WHERE DATE '2024-06-01' - dt_venda BETWEEN 1 AND 365
    GROUP BY cod_produto
    HAVING sum(vl_total) > 0
    WINDOW best_first AS (ORDER BY sum(vl_total) DESC, cod_produto)
)
SELECT cod_produto, posicao, receita, running::DOUBLE / total AS participacao_acumulada,
       CASE WHEN running - receita < total * 0.8 THEN 'A' WHEN running - receita < total * 0.95 THEN 'B' ELSE 'C' END AS classe
FROM ranked
