-- Repeated keys and overlong text in the dimension extracts.
WITH limits AS (
    FROM (VALUES ('nome', 200), ('nome_fornecedor', 200), ('email', 200), ('descricao', 300),
                 ('categoria', 100), ('regiao', 100), ('cidade', 100), ('cpf', 11), ('cnpj', 14),
                 ('uf', 2), ('source_file', 255)) t(campo, longest)
)
SELECT 'stg_cliente' AS tabela, cod_cliente AS codigo, dt_carga, 'cod_cliente' AS campo,
       'CHAVE_REPETIDA' AS motivo, count(*) AS linhas
FROM stg_cliente GROUP BY cod_cliente, dt_carga HAVING count(*) > 1
UNION ALL
SELECT 'stg_cliente', cod_cliente, dt_carga, campo, 'TAMANHO_EXCEDIDO', count(*)
FROM (FROM stg_cliente UNPIVOT (text FOR campo IN (nome, cpf, email, source_file)))
JOIN limits USING (campo) WHERE length(rtrim(text, ' ')) > longest GROUP BY cod_cliente, dt_carga, campo
UNION ALL
SELECT 'stg_produto' AS tabela, cod_produto AS codigo, dt_carga, 'cod_produto' AS campo,
       'CHAVE_REPETIDA' AS motivo, count(*) AS linhas
FROM stg_produto GROUP BY cod_produto, dt_carga HAVING count(*) > 1
UNION ALL
SELECT 'stg_produto', cod_produto, dt_carga, campo, 'TAMANHO_EXCEDIDO', count(*)
FROM (FROM stg_produto UNPIVOT (text FOR campo IN (descricao, categoria, source_file)))
JOIN limits USING (campo) WHERE length(rtrim(text, ' ')) > longest GROUP BY cod_produto, dt_carga, campo
UNION ALL
SELECT 'stg_vendedor' AS tabela, cod_vendedor AS codigo, dt_carga, 'cod_vendedor' AS campo,
       'CHAVE_REPETIDA' AS motivo, count(*) AS linhas
FROM stg_vendedor GROUP BY cod_vendedor, dt_carga HAVING count(*) > 1
UNION ALL
SELECT 'stg_vendedor', cod_vendedor, dt_carga, campo, 'TAMANHO_EXCEDIDO', count(*)
FROM (FROM stg_vendedor UNPIVOT (text FOR campo IN (nome, regiao, source_file)))
JOIN limits USING (campo) WHERE length(rtrim(text, ' ')) > longest GROUP BY cod_vendedor, dt_carga, campo
UNION ALL
SELECT 'stg_fornecedor' AS tabela, cod_fornecedor AS codigo, dt_carga, 'cod_fornecedor' AS campo,
       'CHAVE_REPETIDA' AS motivo, count(*) AS linhas
FROM stg_fornecedor GROUP BY cod_fornecedor, dt_carga HAVING count(*) > 1
UNION ALL
SELECT 'stg_fornecedor', cod_fornecedor, dt_carga, campo, 'TAMANHO_EXCEDIDO', count(*)
FROM (FROM stg_fornecedor UNPIVOT (text FOR campo IN (nome_fornecedor, cnpj, cidade, uf, source_file)))
JOIN limits USING (campo) WHERE length(rtrim(text, ' ')) > longest GROUP BY cod_fornecedor, dt_carga, campo
