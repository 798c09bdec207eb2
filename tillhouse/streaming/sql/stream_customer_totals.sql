-- Totals per customer, with every sale as first sent complete.
WITH sales AS (
    SELECT DISTINCT ON (cod_venda) * FROM stg_vendas
    WHERE qtde IS NOT NULL AND valor_unitario IS NOT NULL
    ORDER BY cod_venda, dt_carga
)
SELECT cod_cliente, count(*) AS vendas, sum((qtde * valor_unitario::DECIMAL(28, 2))::DECIMAL(29, 2)) AS total_vendas,
       min(dt_venda) AS primeira_compra, max(dt_venda) AS ultima_compra,
       CASE WHEN primeira_compra = ultima_compra THEN 'Novo' ELSE 'Recorrente' END AS novo_recorrente
FROM sales
GROUP BY cod_cliente
