-- The wide table with every label. A value is at most the quantile p if at most p * (n - 1) values lie below it.
WITH sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda
    FROM fato_vendas
    WHERE vl_total IS NOT NULL
), sellers AS (
    SELECT vendedor_sk, total AS total_vendas_vendedor,
           CASE WHEN (rank() OVER (ORDER BY total NULLS LAST) - 1) * 100 <= 33 * (count(total) OVER () - 1)
                THEN 'Baixa Performance'
                WHEN (rank() OVER (ORDER BY total NULLS LAST) - 1) * 100 <= 66 * (count(total) OVER () - 1)
                THEN 'Média Performance' ELSE 'Alta Performance' END AS performance_vendedor
    FROM (SELECT vendedor_sk, sum(vl_total) AS total FROM sales WHERE vendedor_sk IS NOT NULL GROUP BY vendedor_sk)
), customers AS (
    SELECT cliente_sk, total AS total_vendas_cliente,
           CASE WHEN (rank() OVER (ORDER BY total NULLS LAST) - 1) * 100 <= 20 * (count(total) OVER () - 1)
                THEN 'Bronze'
                WHEN (rank() OVER (ORDER BY total NULLS LAST) - 1) * 100 <= 80 * (count(total) OVER () - 1)
                THEN 'Prata' ELSE 'Ouro' END AS categoria_cliente
    FROM (SELECT cliente_sk, sum(vl_total) AS total FROM sales WHERE cliente_sk IS NOT NULL GROUP BY cliente_sk)
), labelled AS (
    SELECT *,
           CASE WHEN (rank() OVER (ORDER BY vl_total NULLS LAST) - 1) * 100 <= 25 * (count(vl_total) OVER () - 1)
                THEN 'Low'
                WHEN (rank() OVER (ORDER BY vl_total NULLS LAST) - 1) * 100 <= 75 * (count(vl_total) OVER () - 1)
                THEN 'Medium' ELSE 'High' END AS faixa_venda,
           CASE WHEN (rank() OVER (ORDER BY ticket_medio NULLS LAST) - 1) * 100 <= 50 * (count(ticket_medio) OVER () - 1)
                THEN 'Ticket Baixo' ELSE 'Ticket Alto' END AS classificacao_ticket,
           CASE WHEN month(dt_venda) IN (12, 1, 2) THEN 'Verão' WHEN month(dt_venda) <= 5 THEN 'Outono'
                WHEN month(dt_venda) <= 8 THEN 'Inverno' ELSE 'Primavera' END AS sazonalidade,
           CASE WHEN isodow(dt_venda) >= 6 THEN 'Fim de Semana' ELSE 'Dia Útil' END AS tipo_dia,
           min(dt_venda) FILTER (cliente_sk IS NOT NULL) OVER (PARTITION BY cliente_sk) AS primeira_compra,
           CASE WHEN dt_venda = primeira_compra THEN 'Novo' ELSE 'Recorrente' END AS novo_recorrente
    FROM (SELECT *, (vl_total * 100)::HUGEINT::DOUBLE / (nullif(qtde, 0)::DOUBLE * 100) AS ticket_medio FROM sales)
    LEFT JOIN sellers USING (vendedor_sk)
    LEFT JOIN customers USING (cliente_sk)
)
SELECT fato_id, data_sk, cliente_sk, produto_sk, vendedor_sk, qtde, valor_unitario, vl_total, cod_venda_origem,
       cod_cliente, c.nome AS nome_cliente, cpf, email, dt_nascimento,
       c.ativo AS cliente_ativo, cod_produto, descricao, categoria,
       preco_atual, p.dt_inicio, p.dt_fim, p.ativo AS produto_ativo, lower(hex(p.hash_attr)) AS hash_attr,
       cod_vendedor, v.nome AS nome_vendedor, regiao AS regiao_vendedor, dt_admissao,
       v.ativo AS vendedor_ativo, dt_venda AS data_completa, year(dt_venda)::SMALLINT AS ano,
       month(dt_venda)::TINYINT AS mes, quarter(dt_venda)::TINYINT AS trimestre, monthname(dt_venda) AS nome_mes,
       day(dt_venda)::TINYINT AS dia, dayname(dt_venda) AS nome_dia, isodow(dt_venda) >= 6 AS fim_de_semana,
       faixa_venda, sazonalidade, total_vendas_vendedor, performance_vendedor, ticket_medio, classificacao_ticket,
       total_vendas_cliente, categoria_cliente, tipo_dia, primeira_compra, novo_recorrente
FROM labelled
LEFT JOIN dim_cliente c USING (cliente_sk)
LEFT JOIN dim_produto p USING (produto_sk)
LEFT JOIN dim_vendedor v USING (vendedor_sk)
