-- Nulls per critical column.
SELECT 'fato_id' AS campo, count(*) AS nulos FROM fato_vendas WHERE fato_id IS NULL
UNION ALL
SELECT 'data_sk' AS campo, count(*) AS nulos FROM fato_vendas WHERE data_sk IS NULL
UNION ALL
SELECT 'cliente_sk' AS campo, count(*) AS nulos FROM fato_vendas WHERE cliente_sk IS NULL
UNION ALL
SELECT 'produto_sk' AS campo, count(*) AS nulos FROM fato_vendas WHERE produto_sk IS NULL
UNION ALL
SELECT 'vendedor_sk' AS campo, count(*) AS nulos FROM fato_vendas WHERE vendedor_sk IS NULL
UNION ALL
SELECT 'qtde' AS campo, count(*) AS nulos FROM fato_vendas WHERE qtde IS NULL
UNION ALL
SELECT 'valor_unitario' AS campo, count(*) AS nulos FROM fato_vendas WHERE valor_unitario IS NULL
UNION ALL
SELECT 'vl_total' AS campo, count(*) AS nulos FROM fato_vendas WHERE vl_total IS NULL
