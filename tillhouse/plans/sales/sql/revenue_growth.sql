-- Each product's month against earlier ones.
WITH sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda,
           data_sk // 100 AS ano_mes
    FROM fato_vendas
    WHERE vl_total IS NOT NULL AND dt_venda IS NOT NULL
), monthly AS (
    SELECT cod_produto, ano_mes, date_trunc('month', dt_venda) AS start, sum(vl_total) AS receita
    FROM sales JOIN dim_produto USING (produto_sk)
    GROUP BY ALL
)
SELECT m.cod_produto, m.ano_mes, m.receita, p.receita AS receita_mes_anterior, y.receita AS receita_ano_anterior,
       (m.receita - p.receita)::DOUBLE / nullif(p.receita, 0) AS variacao_mensal,
       (m.receita - y.receita)::DOUBLE / nullif(y.receita, 0) AS variacao_anual,
       sum(m.receita) OVER (PARTITION BY m.cod_produto, year(m.start) ORDER BY m.start) AS receita_acumulada
FROM monthly m
LEFT JOIN monthly p ON p.cod_produto = m.cod_produto AND p.start = m.start - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.cod_produto = m.cod_produto AND y.start = m.start - INTERVAL 1 YEAR
