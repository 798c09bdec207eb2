-- Every returned line with the latest purchase of the same customer and product.
WITH lines AS (
    SELECT fato_id, cod_cliente, cod_produto, qtde::BIGINT AS qtde, vl_total,
           CASE WHEN data_sk BETWEEN 20000101 AND 20501231 THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS day
    FROM fato_vendas LEFT JOIN dim_cliente USING (cliente_sk) LEFT JOIN dim_produto USING (produto_sk)
    QUALIFY fato_id = min(fato_id) OVER (PARTITION BY cod_venda_origem)
), linked AS (
    SELECT r.*, p.fato_id AS fato_id_compra, p.qtde AS bought, (r.day - p.day)::INT AS dias
    FROM (FROM lines WHERE qtde < 0) r
    LEFT JOIN (FROM lines WHERE qtde > 0) p
      ON r.cod_cliente = p.cod_cliente AND r.cod_produto = p.cod_produto AND p.day <= r.day
    QUALIFY row_number() OVER (PARTITION BY r.fato_id ORDER BY p.day DESC, p.fato_id DESC) = 1
)
SELECT fato_id, cod_cliente, cod_produto, day AS dt_devolucao, -qtde AS unidades, -vl_total AS valor, fato_id_compra, dias,
       CASE WHEN bought IS NULL THEN 'SEM_COMPRA'
            WHEN -sum(qtde) OVER (PARTITION BY fato_id_compra) > bought THEN 'EXCEDENTE' ELSE 'CONFERE' END AS situacao
FROM linked
