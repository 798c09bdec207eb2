-- Rows and columns per table.
SELECT 'fato_vendas' AS tabela, count(*) AS registros, (SELECT count(*)::INT FROM (DESCRIBE fato_vendas)) AS colunas
FROM fato_vendas
UNION ALL
SELECT 'dim_cliente' AS tabela, count(*) AS registros, (SELECT count(*)::INT FROM (DESCRIBE dim_cliente)) AS colunas
FROM dim_cliente
UNION ALL
SELECT 'dim_produto' AS tabela, count(*) AS registros, (SELECT count(*)::INT FROM (DESCRIBE dim_produto)) AS colunas
FROM dim_produto
UNION ALL
SELECT 'dim_vendedor' AS tabela, count(*) AS registros, (SELECT count(*)::INT FROM (DESCRIBE dim_vendedor)) AS colunas
FROM dim_vendedor
UNION ALL
SELECT 'dim_fornecedor' AS tabela, count(*) AS registros, (SELECT count(*)::INT FROM (DESCRIBE dim_fornecedor)) AS colunas
FROM dim_fornecedor
