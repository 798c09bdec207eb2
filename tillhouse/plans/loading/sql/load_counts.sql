-- Active customer versions and facts.
SELECT (SELECT count(*) FROM dim_cliente WHERE ativo) AS clientes_ativos, (SELECT count(*) FROM fato_vendas) AS vendas
