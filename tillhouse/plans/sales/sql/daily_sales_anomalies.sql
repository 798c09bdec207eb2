-- Days over three standard deviations from the 28 before.
WITH sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda,
           data_sk // 100 AS ano_mes
    FROM fato_vendas
    WHERE vl_total IS NOT NULL AND dt_venda IS NOT NULL
), daily AS (
    SELECT categoria, dt_venda, sum(vl_total) AS receita FROM sales JOIN dim_produto USING (produto_sk) GROUP BY ALL
)
SELECT d.categoria, d.dt_venda, d.receita, avg(b.receita)::DOUBLE AS media, stddev_samp(b.receita) AS desvio_padrao,
       (d.receita - media) / desvio_padrao AS escore
FROM daily d JOIN daily b ON b.categoria = d.categoria AND d.dt_venda - b.dt_venda BETWEEN 1 AND 28
GROUP BY d.categoria, d.dt_venda, d.receita
HAVING count(*) >= 14 AND count(DISTINCT b.receita) > 1 AND abs(escore) > 3
