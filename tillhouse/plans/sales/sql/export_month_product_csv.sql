-- Sales per month and product name as CSV returns them, with empty text as null.
WITH sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda,
           data_sk // 100 AS ano_mes
    FROM fato_vendas
    WHERE vl_total IS NOT NULL AND dt_venda IS NOT NULL
)
SELECT year(dt_venda)::SMALLINT AS ano, month(dt_venda)::TINYINT AS mes, cod_produto, nullif(p.descricao, '') AS descricao,
       sum(vl_total) AS vendas_totais, coalesce(sum(qtde), 0)::BIGINT AS qtd_total, avg(vl_total)::DOUBLE AS ticket_medio
FROM sales JOIN dim_produto p USING (produto_sk)
WHERE p.descricao IS NOT NULL
GROUP BY ano, mes, cod_produto, p.descricao
