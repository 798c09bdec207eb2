-- Good and bad lines per file.
WITH trimmed AS (
    SELECT linha_id, source_file,
           nullif(trim(cod_venda, ' '), '') AS cod_venda,
           nullif(trim(cod_cliente, ' '), '') AS cod_cliente,
           nullif(trim(cod_produto, ' '), '') AS cod_produto,
           nullif(trim(cod_vendedor, ' '), '') AS cod_vendedor,
           nullif(trim(dt_venda, ' '), '') AS dt_venda,
           nullif(trim(qtde, ' '), '') AS qtde,
           nullif(trim(valor_unitario, ' '), '') AS valor_unitario
    FROM dump_vendas
), typed AS (
    SELECT linha_id, source_file,
           CASE WHEN regexp_full_match(cod_venda, '[+-]?[0-9]+') THEN try_cast(cod_venda AS BIGINT) END AS cod_venda,
           CASE WHEN regexp_full_match(cod_cliente, '[+-]?[0-9]+') THEN try_cast(cod_cliente AS BIGINT) END AS cod_cliente,
           CASE WHEN regexp_full_match(cod_produto, '[+-]?[0-9]+') THEN try_cast(cod_produto AS BIGINT) END AS cod_produto,
           CASE WHEN regexp_full_match(cod_vendedor, '[+-]?[0-9]+') THEN try_cast(cod_vendedor AS BIGINT) END AS cod_vendedor,
           CASE WHEN regexp_full_match(dt_venda, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dt_venda >= '0001'
                THEN try_cast(dt_venda AS DATE) END AS dt_venda,
           CASE WHEN regexp_full_match(qtde, '[+-]?[0-9]+') THEN try_cast(qtde AS INT) END AS qtde,
           CASE WHEN regexp_full_match(valor_unitario, '[+-]?[0-9]{1,16}(\.[0-9]{1,2})?')
                THEN try_cast(valor_unitario AS DECIMAL(18, 2)) END AS valor_unitario
    FROM trimmed
), checked AS (
    SELECT *, cod_venda IS NOT NULL AND cod_cliente IS NOT NULL AND cod_produto IS NOT NULL AND cod_vendedor IS NOT NULL
              AND qtde IS NOT NULL AND valor_unitario IS NOT NULL AND year(dt_venda) BETWEEN 2000 AND 2050 AS good
    FROM typed
)
SELECT source_file, count(*) FILTER (good) AS aceitas, count(*) - aceitas AS rejeitadas,
       coalesce(sum((qtde * valor_unitario::DECIMAL(28, 2))::DECIMAL(29, 2)) FILTER (good), 0) AS valor_aceito
FROM checked
GROUP BY source_file
