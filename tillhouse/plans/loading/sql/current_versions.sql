-- The last active version of every member.
SELECT 'Cliente' AS dimensao, cod_cliente AS codigo, cliente_sk AS sk, nome AS nome, dt_inicio
FROM (SELECT DISTINCT ON (cod_cliente) * FROM dim_cliente WHERE ativo ORDER BY cod_cliente, cliente_sk DESC)
UNION ALL
SELECT 'Produto' AS dimensao, cod_produto AS codigo, produto_sk AS sk, descricao AS nome, dt_inicio
FROM (SELECT DISTINCT ON (cod_produto) * FROM dim_produto WHERE ativo ORDER BY cod_produto, produto_sk DESC)
UNION ALL
SELECT 'Vendedor' AS dimensao, cod_vendedor AS codigo, vendedor_sk AS sk, nome AS nome, dt_inicio
FROM (SELECT DISTINCT ON (cod_vendedor) * FROM dim_vendedor WHERE ativo ORDER BY cod_vendedor, vendedor_sk DESC)
UNION ALL
SELECT 'Fornecedor' AS dimensao, cod_fornecedor AS codigo, fornecedor_sk AS sk, nome_fornecedor AS nome, dt_inicio
FROM (SELECT DISTINCT ON (cod_fornecedor) * FROM dim_fornecedor WHERE ativo ORDER BY cod_fornecedor, fornecedor_sk DESC)
