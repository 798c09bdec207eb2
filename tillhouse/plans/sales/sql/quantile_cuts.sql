-- The seven cut points.
WITH sales AS (
    SELECT * FROM fato_vendas WHERE vl_total IS NOT NULL
), venda AS (
    SELECT vl_total::DOUBLE AS x FROM sales
), ticket AS (
    SELECT vl_total::DOUBLE / qtde AS x FROM sales WHERE qtde != 0
), vendedor AS (
    SELECT sum(vl_total)::DOUBLE AS x FROM sales WHERE vendedor_sk IS NOT NULL GROUP BY vendedor_sk
), cliente AS (
    SELECT sum(vl_total)::DOUBLE AS x FROM sales WHERE cliente_sk IS NOT NULL GROUP BY cliente_sk
)
SELECT 'venda' AS medida, 25 AS percentil, count(x) AS valores, quantile_cont(x, 0.25) AS corte FROM venda
UNION ALL
SELECT 'venda' AS medida, 75 AS percentil, count(x) AS valores, quantile_cont(x, 0.75) AS corte FROM venda
UNION ALL
SELECT 'ticket' AS medida, 50 AS percentil, count(x) AS valores, quantile_cont(x, 0.5) AS corte FROM ticket
UNION ALL
SELECT 'vendedor' AS medida, 33 AS percentil, count(x) AS valores, quantile_cont(x, 0.33) AS corte FROM vendedor
UNION ALL
SELECT 'vendedor' AS medida, 66 AS percentil, count(x) AS valores, quantile_cont(x, 0.66) AS corte FROM vendedor
UNION ALL
SELECT 'cliente' AS medida, 20 AS percentil, count(x) AS valores, quantile_cont(x, 0.2) AS corte FROM cliente
UNION ALL
SELECT 'cliente' AS medida, 80 AS percentil, count(x) AS valores, quantile_cont(x, 0.8) AS corte FROM cliente
