-- Every sale with its versions and day.
WITH sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda
    FROM fato_vendas
    WHERE vl_total IS NOT NULL
)
SELECT fato_id, data_sk, cliente_sk, produto_sk, vendedor_sk, qtde, valor_unitario, vl_total, cod_venda_origem,
       cod_cliente, c.nome AS nome_cliente, cpf, email, dt_nascimento,
       c.ativo AS cliente_ativo, cod_produto, descricao, categoria,
       preco_atual, p.dt_inicio, p.dt_fim, p.ativo AS produto_ativo, lower(hex(p.hash_attr)) AS hash_attr,
       cod_vendedor, v.nome AS nome_vendedor, regiao AS regiao_vendedor, dt_admissao,
       v.ativo AS vendedor_ativo, dt_venda AS data_completa, year(dt_venda)::SMALLINT AS ano,
       month(dt_venda)::TINYINT AS mes, quarter(dt_venda)::TINYINT AS trimestre, monthname(dt_venda) AS nome_mes,
       day(dt_venda)::TINYINT AS dia, dayname(dt_venda) AS nome_dia, isodow(dt_venda) >= 6 AS fim_de_semana
FROM sales
LEFT JOIN dim_cliente c USING (cliente_sk)
LEFT JOIN dim_produto p USING (produto_sk)
LEFT JOIN dim_vendedor v USING (vendedor_sk)
