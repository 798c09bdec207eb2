-- Sales per season. The mean is rounded half-to-even in whole cents.
WITH sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda
    FROM fato_vendas
    WHERE vl_total IS NOT NULL
), seasons AS (
    SELECT *,
           CASE WHEN month(dt_venda) IN (12, 1, 2) THEN 'Verão' WHEN month(dt_venda) <= 5 THEN 'Outono'
                WHEN month(dt_venda) <= 8 THEN 'Inverno' ELSE 'Primavera' END AS sazonalidade
    FROM sales
), sums AS (
    SELECT sazonalidade, count(*) AS vendas, sum(vl_total) AS total, abs(total * 100)::HUGEINT AS cents
    FROM seasons
    GROUP BY sazonalidade
)
SELECT sazonalidade, vendas, total AS vl_total,
       (sign(total) * (cents // vendas + (2 * (cents % vendas) + cents // vendas % 2 > vendas)::INT) * 0.01)::DECIMAL(38, 2)
           AS vl_medio
FROM sums
