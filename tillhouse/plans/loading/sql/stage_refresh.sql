-- The latest row of every key of the five extracts, stamped.
SELECT 'stg_cliente' AS tabela, cod_cliente AS codigo,
       concat(nome, '|', cpf, '|', email, '|', dt_nascimento) AS atributos,
       TIMESTAMP '2024-07-01 02:00:00' AS dt_carga, 'OLTP_CLIENTE' AS source_file
FROM (SELECT DISTINCT ON (cod_cliente) * FROM stg_cliente ORDER BY cod_cliente, dt_carga DESC)
UNION ALL
SELECT 'stg_produto' AS tabela, cod_produto AS codigo,
       concat(descricao, '|', categoria, '|', preco) AS atributos,
       TIMESTAMP '2024-07-01 02:00:00' AS dt_carga, 'OLTP_PRODUTO' AS source_file
FROM (SELECT DISTINCT ON (cod_produto) * FROM stg_produto ORDER BY cod_produto, dt_carga DESC)
UNION ALL
SELECT 'stg_vendedor' AS tabela, cod_vendedor AS codigo,
       concat(nome, '|', regiao, '|', dt_admissao) AS atributos,
       TIMESTAMP '2024-07-01 02:00:00' AS dt_carga, 'OLTP_VENDEDOR' AS source_file
FROM (SELECT DISTINCT ON (cod_vendedor) * FROM stg_vendedor ORDER BY cod_vendedor, dt_carga DESC)
UNION ALL
SELECT 'stg_fornecedor' AS tabela, cod_fornecedor AS codigo,
       concat(nome_fornecedor, '|', cnpj, '|', cidade, '|', uf) AS atributos,
       TIMESTAMP '2024-07-01 02:00:00' AS dt_carga, 'OLTP_FORNECEDOR' AS source_file
FROM (SELECT DISTINCT ON (cod_fornecedor) * FROM stg_fornecedor ORDER BY cod_fornecedor, dt_carga DESC)
UNION ALL
SELECT 'stg_vendas' AS tabela, cod_venda AS codigo,
       concat(cod_cliente, '|', cod_produto, '|', cod_vendedor, '|', dt_venda, '|', qtde, '|', valor_unitario) AS atributos,
       TIMESTAMP '2024-07-01 02:00:00' AS dt_carga, 'OLTP_VENDAS' AS source_file
FROM (SELECT DISTINCT ON (cod_venda) * FROM stg_vendas ORDER BY cod_venda, dt_carga DESC)
