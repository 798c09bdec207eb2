-- Tiers per quarter and the moves between them. A value is above the quantile p if over p * (n - 1) lie below it.
WITH sales AS (
    SELECT *, date_trunc('quarter',
              CASE WHEN data_sk BETWEEN 20000101 AND 20501231 THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END) AS period
    FROM fato_vendas WHERE vl_total NOTNULL AND period NOTNULL
), totals(dimensao, codigo, period, total, low, high, labels) AS (
    SELECT 'Cliente', cod_cliente, period, sum(vl_total), 20, 80, ['Bronze', 'Prata', 'Ouro']
    FROM sales JOIN dim_cliente USING (cliente_sk) GROUP BY cod_cliente, period
    UNION ALL
    SELECT 'Vendedor', cod_vendedor, period, sum(vl_total), 33, 66,
           ['Baixa Performance', 'Média Performance', 'Alta Performance']
    FROM sales JOIN dim_vendedor USING (vendedor_sk) GROUP BY cod_vendedor, period
), tiers AS (
    SELECT *, 1 + (below * 100 > low * rest)::INT + (below * 100 > high * rest)::INT AS tier
    FROM (SELECT *, rank() OVER (PARTITION BY dimensao, period ORDER BY total) - 1 AS below,
                 count(*) OVER (PARTITION BY dimensao, period) - 1 AS rest,
                 min(period) OVER (PARTITION BY dimensao, codigo) AS first_period
          FROM totals)
)
SELECT t.dimensao, t.codigo, year(t.period)::SMALLINT AS ano, quarter(t.period)::TINYINT AS trimestre,
       t.total AS total_vendas, t.labels[t.tier] AS faixa, t.labels[was.tier] AS faixa_anterior,
       CASE WHEN t.period = t.first_period THEN 'NOVO' WHEN was.tier IS NULL THEN 'REATIVADO'
            WHEN t.tier > was.tier THEN 'SUBIU' WHEN t.tier < was.tier THEN 'DESCEU' ELSE 'MANTEVE' END AS movimento
FROM tiers t
LEFT JOIN tiers was ON was.dimensao = t.dimensao AND was.codigo = t.codigo AND was.period + INTERVAL 3 MONTH = t.period
