-- Every line of the dump, typed, with the reason it is quarantined.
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
    SELECT t.* EXCLUDE (source_file),
           CASE WHEN (t.cod_venda IS NULL AND r.cod_venda IS NOT NULL)
                  OR (t.cod_cliente IS NULL AND r.cod_cliente IS NOT NULL)
                  OR (t.cod_produto IS NULL AND r.cod_produto IS NOT NULL)
                  OR (t.cod_vendedor IS NULL AND r.cod_vendedor IS NOT NULL)
                  OR (t.dt_venda IS NULL AND r.dt_venda IS NOT NULL)
                  OR (t.qtde IS NULL AND r.qtde IS NOT NULL)
                  OR (t.valor_unitario IS NULL AND r.valor_unitario IS NOT NULL) THEN 'TIPO_INVALIDO'
                WHEN t.cod_venda IS NULL OR t.cod_cliente IS NULL OR t.cod_produto IS NULL
                  OR t.cod_vendedor IS NULL OR t.dt_venda IS NULL THEN 'NULO_OBRIGATORIO' END AS fault
    FROM typed t JOIN trimmed r USING (linha_id)
)
SELECT * EXCLUDE (fault),
       coalesce(fault, CASE WHEN linha_id < max(linha_id) OVER (PARTITION BY cod_venda, fault) THEN 'CHAVE_REPETIDA' END) AS motivo
FROM checked
