-- Values below zero per measure.
SELECT 'qtde' AS campo, count(*) AS negativos FROM fato_vendas WHERE qtde < 0
UNION ALL
SELECT 'valor_unitario' AS campo, count(*) AS negativos FROM fato_vendas WHERE valor_unitario < 0
UNION ALL
SELECT 'vl_total' AS campo, count(*) AS negativos FROM fato_vendas WHERE vl_total < 0
