-- Statistics of the three measures.
SELECT 'qtde' AS medida, count(x) AS contagem, avg(x) AS media, stddev_samp(x) AS desvio_padrao, min(x) AS minimo,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximo
FROM (SELECT qtde::DOUBLE AS x FROM fato_vendas WHERE vl_total IS NOT NULL)
UNION ALL
SELECT 'valor_unitario' AS medida, count(x) AS contagem, avg(x) AS media, stddev_samp(x) AS desvio_padrao, min(x) AS minimo,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximo
FROM (SELECT valor_unitario::DOUBLE AS x FROM fato_vendas WHERE vl_total IS NOT NULL)
UNION ALL
SELECT 'vl_total' AS medida, count(x) AS contagem, avg(x) AS media, stddev_samp(x) AS desvio_padrao, min(x) AS minimo,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximo
FROM (SELECT vl_total::DOUBLE AS x FROM fato_vendas WHERE vl_total IS NOT NULL)
