-- The control totals after one undisturbed load.
WITH changed_cliente AS (
    SELECT s.*
    FROM (SELECT DISTINCT ON (cod_cliente) * FROM stg_cliente ORDER BY cod_cliente, dt_carga DESC) s
    LEFT JOIN (SELECT DISTINCT ON (cod_cliente) * FROM dim_cliente WHERE ativo ORDER BY cod_cliente, cliente_sk DESC) d
        USING (cod_cliente)
    WHERE d.cliente_sk IS NULL
       OR [concat(s.nome), concat(s.cpf), concat(s.email), concat(s.dt_nascimento)]
       != [concat(d.nome), concat(d.cpf), concat(d.email), concat(d.dt_nascimento)]
), changed_produto AS (
    SELECT s.*
    FROM (SELECT DISTINCT ON (cod_produto) * FROM stg_produto ORDER BY cod_produto, dt_carga DESC) s
    LEFT JOIN (SELECT DISTINCT ON (cod_produto) * FROM dim_produto WHERE ativo ORDER BY cod_produto, produto_sk DESC) d
        USING (cod_produto)
    WHERE d.produto_sk IS NULL
       OR [concat(s.descricao), concat(s.categoria), concat(s.preco)]
       != [concat(d.descricao), concat(d.categoria), concat(d.preco_atual)]
), changed_vendedor AS (
    SELECT s.*
    FROM (SELECT DISTINCT ON (cod_vendedor) * FROM stg_vendedor ORDER BY cod_vendedor, dt_carga DESC) s
    LEFT JOIN (SELECT DISTINCT ON (cod_vendedor) * FROM dim_vendedor WHERE ativo ORDER BY cod_vendedor, vendedor_sk DESC) d
        USING (cod_vendedor)
    WHERE d.vendedor_sk IS NULL
       OR [concat(s.nome), concat(s.regiao), concat(s.dt_admissao)]
       != [concat(d.nome), concat(d.regiao), concat(d.dt_admissao)]
), changed_fornecedor AS (
    SELECT s.*
    FROM (SELECT DISTINCT ON (cod_fornecedor) * FROM stg_fornecedor ORDER BY cod_fornecedor, dt_carga DESC) s
    LEFT JOIN (SELECT DISTINCT ON (cod_fornecedor) * FROM dim_fornecedor WHERE ativo ORDER BY cod_fornecedor, fornecedor_sk DESC) d
        USING (cod_fornecedor)
    WHERE d.fornecedor_sk IS NULL
       OR [concat(s.nome_fornecedor), concat(s.cnpj), concat(s.cidade), concat(s.uf)]
       != [concat(d.nome_fornecedor), concat(d.cnpj), concat(d.cidade), concat(d.uf)]
), totals AS (
    SELECT vl_total FROM fato_vendas
    UNION ALL
    SELECT (qtde * valor_unitario::DECIMAL(28, 2))::DECIMAL(29, 2)
    FROM (SELECT DISTINCT ON (cod_venda) * FROM stg_vendas ORDER BY cod_venda, dt_carga DESC)
    WHERE qtde IS NOT NULL AND valor_unitario IS NOT NULL AND year(dt_venda) BETWEEN 2000 AND 2050
      AND cod_venda NOT IN (SELECT cod_venda_origem FROM fato_vendas)
      AND cod_cliente IN (SELECT cod_cliente FROM dim_cliente WHERE ativo UNION SELECT cod_cliente FROM stg_cliente)
      AND cod_produto IN (SELECT cod_produto FROM dim_produto WHERE ativo UNION SELECT cod_produto FROM stg_produto)
      AND cod_vendedor IN (SELECT cod_vendedor FROM dim_vendedor WHERE ativo UNION SELECT cod_vendedor FROM stg_vendedor)
)
SELECT 'dim_cliente' AS tabela, count(*) + (SELECT count(*) FROM changed_cliente) AS linhas,
       count(*) FILTER (ativo AND cod_cliente NOT IN (SELECT cod_cliente FROM changed_cliente))
           + (SELECT count(*) FROM changed_cliente) AS ativos,
       NULL::DECIMAL(38, 2) AS vl_total
FROM dim_cliente
UNION ALL
SELECT 'dim_produto' AS tabela, count(*) + (SELECT count(*) FROM changed_produto) AS linhas,
       count(*) FILTER (ativo AND cod_produto NOT IN (SELECT cod_produto FROM changed_produto))
           + (SELECT count(*) FROM changed_produto) AS ativos,
       NULL::DECIMAL(38, 2) AS vl_total
FROM dim_produto
UNION ALL
SELECT 'dim_vendedor' AS tabela, count(*) + (SELECT count(*) FROM changed_vendedor) AS linhas,
       count(*) FILTER (ativo AND cod_vendedor NOT IN (SELECT cod_vendedor FROM changed_vendedor))
           + (SELECT count(*) FROM changed_vendedor) AS ativos,
       NULL::DECIMAL(38, 2) AS vl_total
FROM dim_vendedor
UNION ALL
SELECT 'dim_fornecedor' AS tabela, count(*) + (SELECT count(*) FROM changed_fornecedor) AS linhas,
       count(*) FILTER (ativo AND cod_fornecedor NOT IN (SELECT cod_fornecedor FROM changed_fornecedor))
           + (SELECT count(*) FROM changed_fornecedor) AS ativos,
       NULL::DECIMAL(38, 2) AS vl_total
FROM dim_fornecedor
UNION ALL
SELECT 'fato_vendas', count(*), NULL, sum(vl_total) FROM totals
