-- The first usable load of each sale, with known keys and a recomputed total.
WITH staying AS (
    SELECT * FROM fato_vendas
    WHERE qtde NOTNULL AND valor_unitario NOTNULL
      AND CASE WHEN data_sk BETWEEN 20000101 AND 20501231 THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END NOTNULL
    QUALIFY fato_id = min(fato_id) OVER (PARTITION BY cod_venda_origem)
), mended AS (
    SELECT f.* REPLACE (
        coalesce(c.cliente_sk, -1) AS cliente_sk, coalesce(p.produto_sk, -1) AS produto_sk,
        coalesce(v.vendedor_sk, -1) AS vendedor_sk, (qtde * valor_unitario::DECIMAL(28, 2))::DECIMAL(29, 2) AS vl_total)
    FROM staying f
    LEFT JOIN dim_cliente c ON c.cliente_sk = f.cliente_sk
    LEFT JOIN dim_produto p ON p.produto_sk = f.produto_sk
    LEFT JOIN dim_vendedor v ON v.vendedor_sk = f.vendedor_sk
)
SELECT *, fato_id IN (SELECT fato_id FROM (FROM mended EXCEPT FROM staying)) AS corrigida FROM mended
