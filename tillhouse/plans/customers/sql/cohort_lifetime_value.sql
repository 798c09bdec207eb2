-- Buyers and revenue per cohort and month since its first.
WITH purchases AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda,
           data_sk // 100 AS ano_mes
    FROM fato_vendas
    WHERE vl_total > 0 AND dt_venda IS NOT NULL
), bought AS (
    SELECT cod_cliente, dt_venda, vl_total, min(ano_mes) OVER customer AS coorte, min(dt_venda) OVER customer AS first_day
    FROM purchases JOIN dim_cliente USING (cliente_sk)
    WINDOW customer AS (PARTITION BY cod_cliente)
)
SELECT coorte, meses, tamanho, count(DISTINCT cod_cliente) AS compradores, compradores / tamanho AS retencao,
       sum(vl_total) AS receita, (sum(sum(vl_total)) OVER (PARTITION BY coorte ORDER BY meses))::DOUBLE / tamanho AS ltv
FROM (SELECT *, date_diff('month', first_day, dt_venda)::INT AS meses FROM bought)
JOIN (SELECT coorte, count(DISTINCT cod_cliente) AS tamanho FROM bought GROUP BY coorte) USING (coorte)
GROUP BY coorte, meses, tamanho
