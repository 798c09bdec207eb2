-- Consecutive ids for the unloaded sales.
SELECT cod_venda, (SELECT coalesce(max(fato_id), 0) FROM fato_vendas) + row_number() OVER (ORDER BY cod_venda) AS fato_id
FROM (SELECT cod_venda FROM stg_vendas EXCEPT SELECT cod_venda_origem FROM fato_vendas)
