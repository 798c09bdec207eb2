-- Each sale on the first day it can load, with the versions current on that day.
WITH sales AS (
    SELECT *, dt_carga::DATE AS day FROM stg_vendas
    QUALIFY row_number() OVER (PARTITION BY cod_venda, day ORDER BY dt_carga DESC) = 1
), daily_cliente AS (
    SELECT *, dt_carga::DATE AS day FROM stg_cliente
    QUALIFY row_number() OVER (PARTITION BY cod_cliente, day ORDER BY dt_carga DESC) = 1
), versions_cliente AS (
    SELECT * FROM (
        SELECT cod_cliente, day, day AS inicio, [concat(nome), concat(cpf), concat(email), concat(dt_nascimento)] AS state
        FROM daily_cliente
        UNION ALL
        SELECT cod_cliente, DATE '0001-01-01', dt_inicio, [concat(nome), concat(cpf), concat(email), concat(dt_nascimento)]
        FROM (SELECT DISTINCT ON (cod_cliente) * FROM dim_cliente WHERE ativo ORDER BY cod_cliente, cliente_sk DESC)
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cod_cliente ORDER BY day)
), daily_produto AS (
    SELECT *, dt_carga::DATE AS day FROM stg_produto
    QUALIFY row_number() OVER (PARTITION BY cod_produto, day ORDER BY dt_carga DESC) = 1
), versions_produto AS (
    SELECT * FROM (
        SELECT cod_produto, day, day AS inicio, [concat(descricao), concat(categoria), concat(preco)] AS state
        FROM daily_produto
        UNION ALL
        SELECT cod_produto, DATE '0001-01-01', dt_inicio, [concat(descricao), concat(categoria), concat(preco_atual)]
        FROM (SELECT DISTINCT ON (cod_produto) * FROM dim_produto WHERE ativo ORDER BY cod_produto, produto_sk DESC)
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cod_produto ORDER BY day)
), daily_vendedor AS (
    SELECT *, dt_carga::DATE AS day FROM stg_vendedor
    QUALIFY row_number() OVER (PARTITION BY cod_vendedor, day ORDER BY dt_carga DESC) = 1
), versions_vendedor AS (
    SELECT * FROM (
        SELECT cod_vendedor, day, day AS inicio, [concat(nome), concat(regiao), concat(dt_admissao)] AS state
        FROM daily_vendedor
        UNION ALL
        SELECT cod_vendedor, DATE '0001-01-01', dt_inicio, [concat(nome), concat(regiao), concat(dt_admissao)]
        FROM (SELECT DISTINCT ON (cod_vendedor) * FROM dim_vendedor WHERE ativo ORDER BY cod_vendedor, vendedor_sk DESC)
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cod_vendedor ORDER BY day)
)
SELECT cod_venda AS cod_venda_origem, s.day AS dt_execucao, strftime(dt_venda, '%Y%m%d')::INT AS data_sk,
       (qtde * valor_unitario::DECIMAL(28, 2))::DECIMAL(29, 2) AS vl_total,
       c.inicio AS inicio_cliente, p.inicio AS inicio_produto, v.inicio AS inicio_vendedor
FROM sales s
ASOF JOIN versions_cliente c ON s.cod_cliente = c.cod_cliente AND s.day >= c.day
ASOF JOIN versions_produto p ON s.cod_produto = p.cod_produto AND s.day >= p.day
ASOF JOIN versions_vendedor v ON s.cod_vendedor = v.cod_vendedor AND s.day >= v.day
WHERE qtde IS NOT NULL AND valor_unitario IS NOT NULL AND year(dt_venda) BETWEEN 2000 AND 2050
  AND cod_venda NOT IN (SELECT cod_venda_origem FROM fato_vendas)
QUALIFY row_number() OVER (PARTITION BY cod_venda ORDER BY s.day) = 1
