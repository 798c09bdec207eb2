-- The delays of unloaded sales per day of first arrival.
WITH arrivals AS (
    SELECT DISTINCT ON (cod_venda) * FROM stg_vendas ORDER BY cod_venda, dt_carga
)
SELECT dt_carga::DATE AS dt_chegada, count(*) AS vendas, count(*) FILTER (delay > 1) AS atrasadas,
       count(*) FILTER (delay < 0) AS futuras, quantile_cont(delay, 0.5) AS mediana_dias,
       quantile_cont(delay, 0.95) AS p95_dias, max(delay)::INT AS maximo_dias
FROM (SELECT *, dt_carga::DATE - dt_venda AS delay FROM arrivals)
WHERE cod_venda NOT IN (SELECT cod_venda_origem FROM fato_vendas)
GROUP BY dt_chegada
