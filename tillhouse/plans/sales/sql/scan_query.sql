-- Sales by whether the versions they point to are active.
SELECT (SELECT ativo FROM dim_cliente d WHERE d.cliente_sk = f.cliente_sk) AS cliente_ativo,
       (SELECT ativo FROM dim_produto d WHERE d.produto_sk = f.produto_sk) AS produto_ativo,
       (SELECT ativo FROM dim_vendedor d WHERE d.vendedor_sk = f.vendedor_sk) AS vendedor_ativo,
       count(*) AS vendas, sum(vl_total) AS vl_total
FROM fato_vendas f
WHERE vl_total IS NOT NULL
GROUP BY 1, 2, 3
