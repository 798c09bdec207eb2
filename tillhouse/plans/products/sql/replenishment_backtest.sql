-- Each product's stock week by week, and what every day's demand finds of it.
WITH RECURSIVE demand AS (
    SELECT cod_produto, sum(qtde)::BIGINT AS units,
           CASE WHEN data_sk BETWEEN 20000101 AND 20501231 THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS day
    FROM fato_vendas JOIN dim_produto USING (produto_sk) WHERE qtde > 0 AND day NOTNULL GROUP BY ALL
), days AS (
    SELECT cod_produto, date_trunc('week', day)::DATE AS monday, coalesce(units, 0) AS wanted,
           sum(wanted) OVER (PARTITION BY cod_produto, monday ORDER BY day) AS so_far,
           sum(wanted) OVER (PARTITION BY cod_produto ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS recent, day
    FROM (SELECT cod_produto,
                 unnest(generate_series(min(day), (SELECT max(day) FROM demand), INTERVAL 1 DAY))::DATE AS day
          FROM demand GROUP BY cod_produto)
    LEFT JOIN demand USING (cod_produto, day)
), weeks AS MATERIALIZED (
    SELECT cod_produto, monday, sum(wanted)::BIGINT AS wanted, max(recent) FILTER (day = monday)::BIGINT AS recent
    FROM days GROUP BY ALL
), mornings(cod_produto, monday, stock, ordered, wanted) AS (
    SELECT cod_produto, min(monday), 0::BIGINT, 0::BIGINT, 0::BIGINT FROM weeks GROUP BY cod_produto
    UNION ALL
    SELECT w.cod_produto, w.monday, greatest(m.stock - m.wanted, 0) + m.ordered,
           greatest(w.recent - greatest(m.stock - m.wanted, 0) - m.ordered, 0), w.wanted
    FROM mornings m JOIN weeks w ON w.cod_produto = m.cod_produto AND w.monday = m.monday + 7
)
SELECT cod_produto, count(*)::INT AS dias, sum(days.wanted)::BIGINT AS demanda,
       sum(least(so_far, stock) - least(so_far - days.wanted, stock))::BIGINT AS atendida,
       count_if(days.wanted > 0 AND so_far > stock)::INT AS dias_de_ruptura,
       count_if(day = monday AND ordered > 0)::INT AS pedidos,
       avg(greatest(stock - so_far, 0)) AS estoque_medio, atendida / demanda AS disponibilidade
FROM days JOIN mornings USING (cod_produto, monday) GROUP BY cod_produto
