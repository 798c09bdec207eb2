-- What a merge would do with each delivered key.
SELECT 'Cliente' AS dimensao, cod_cliente AS codigo, cliente_sk AS sk_atual,
       CASE WHEN cliente_sk IS NULL THEN 'NOVO'
            WHEN [concat(s.nome), concat(s.cpf), concat(s.email), concat(s.dt_nascimento)]
              != [concat(d.nome), concat(d.cpf), concat(d.email), concat(d.dt_nascimento)] THEN 'ALTERADO'
            ELSE 'INALTERADO' END AS acao
FROM (SELECT DISTINCT ON (cod_cliente) * FROM stg_cliente ORDER BY cod_cliente, dt_carga DESC) s
LEFT JOIN (SELECT DISTINCT ON (cod_cliente) * FROM dim_cliente WHERE ativo ORDER BY cod_cliente, cliente_sk DESC) d
    USING (cod_cliente)
UNION ALL
SELECT 'Produto' AS dimensao, cod_produto AS codigo, produto_sk AS sk_atual,
       CASE WHEN produto_sk IS NULL THEN 'NOVO'
            WHEN [concat(s.descricao), concat(s.categoria), concat(s.preco)]
              != [concat(d.descricao), concat(d.categoria), concat(d.preco_atual)] THEN 'ALTERADO'
            ELSE 'INALTERADO' END AS acao
FROM (SELECT DISTINCT ON (cod_produto) * FROM stg_produto ORDER BY cod_produto, dt_carga DESC) s
LEFT JOIN (SELECT DISTINCT ON (cod_produto) * FROM dim_produto WHERE ativo ORDER BY cod_produto, produto_sk DESC) d
    USING (cod_produto)
UNION ALL
SELECT 'Vendedor' AS dimensao, cod_vendedor AS codigo, vendedor_sk AS sk_atual,
       CASE WHEN vendedor_sk IS NULL THEN 'NOVO'
            WHEN [concat(s.nome), concat(s.regiao), concat(s.dt_admissao)]
              != [concat(d.nome), concat(d.regiao), concat(d.dt_admissao)] THEN 'ALTERADO'
            ELSE 'INALTERADO' END AS acao
FROM (SELECT DISTINCT ON (cod_vendedor) * FROM stg_vendedor ORDER BY cod_vendedor, dt_carga DESC) s
LEFT JOIN (SELECT DISTINCT ON (cod_vendedor) * FROM dim_vendedor WHERE ativo ORDER BY cod_vendedor, vendedor_sk DESC) d
    USING (cod_vendedor)
UNION ALL
SELECT 'Fornecedor' AS dimensao, cod_fornecedor AS codigo, fornecedor_sk AS sk_atual,
       CASE WHEN fornecedor_sk IS NULL THEN 'NOVO'
            WHEN [concat(s.nome_fornecedor), concat(s.cnpj), concat(s.cidade), concat(s.uf)]
              != [concat(d.nome_fornecedor), concat(d.cnpj), concat(d.cidade), concat(d.uf)] THEN 'ALTERADO'
            ELSE 'INALTERADO' END AS acao
FROM (SELECT DISTINCT ON (cod_fornecedor) * FROM stg_fornecedor ORDER BY cod_fornecedor, dt_carga DESC) s
LEFT JOIN (SELECT DISTINCT ON (cod_fornecedor) * FROM dim_fornecedor WHERE ativo ORDER BY cod_fornecedor, fornecedor_sk DESC) d
    USING (cod_fornecedor)
