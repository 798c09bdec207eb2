-- The sales that one load on 2024-07-01 appends, with the start of each version they point to.
WITH sales AS (
    SELECT DISTINCT ON (cod_venda) * FROM stg_vendas ORDER BY cod_venda, dt_carga DESC
), changed_cliente AS (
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
), merged_cliente AS (
    SELECT cod_cliente, DATE '2024-07-01' AS inicio_cliente FROM changed_cliente
    UNION ALL
    SELECT cod_cliente, arg_max(dt_inicio, cliente_sk)
    FROM dim_cliente ANTI JOIN changed_cliente USING (cod_cliente) WHERE ativo GROUP BY cod_cliente
), merged_produto AS (
    SELECT cod_produto, DATE '2024-07-01' AS inicio_produto FROM changed_produto
    UNION ALL
    SELECT cod_produto, arg_max(dt_inicio, produto_sk)
    FROM dim_produto ANTI JOIN changed_produto USING (cod_produto) WHERE ativo GROUP BY cod_produto
), merged_vendedor AS (
    SELECT cod_vendedor, DATE '2024-07-01' AS inicio_vendedor FROM changed_vendedor
    UNION ALL
    SELECT cod_vendedor, arg_max(dt_inicio, vendedor_sk)
    FROM dim_vendedor ANTI JOIN changed_vendedor USING (cod_vendedor) WHERE ativo GROUP BY cod_vendedor
)
SELECT cod_venda AS cod_venda_origem, strftime(dt_venda, '%Y%m%d')::INT AS data_sk, qtde, valor_unitario,
       (qtde * valor_unitario::DECIMAL(28, 2))::DECIMAL(29, 2) AS vl_total,
       cod_cliente, inicio_cliente, cod_produto, inicio_produto, cod_vendedor, inicio_vendedor
FROM sales
JOIN merged_cliente USING (cod_cliente)
JOIN merged_produto USING (cod_produto)
JOIN merged_vendedor USING (cod_vendedor)
WHERE qtde IS NOT NULL AND valor_unitario IS NOT NULL AND year(dt_venda) BETWEEN 2000 AND 2050
  AND cod_venda NOT IN (SELECT cod_venda_origem FROM fato_vendas)
