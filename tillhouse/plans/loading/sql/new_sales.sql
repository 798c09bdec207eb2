-- The delivered sales that are not loaded.
WITH sales AS (
    SELECT DISTINCT ON (cod_venda) * FROM stg_vendas ORDER BY cod_venda, dt_carga DESC
)
SELECT *, (qtde * valor_unitario::DECIMAL(28, 2))::DECIMAL(29, 2) AS vl_total
FROM sales
WHERE cod_venda NOT IN (SELECT cod_venda_origem FROM fato_vendas)
