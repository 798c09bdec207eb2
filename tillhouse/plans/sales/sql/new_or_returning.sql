-- Every sale against its customer's first day.
WITH sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda
    FROM fato_vendas
    WHERE vl_total IS NOT NULL
)
SELECT fato_id, cliente_sk, dt_venda AS data_completa,
       min(dt_venda) FILTER (cliente_sk IS NOT NULL) OVER (PARTITION BY cliente_sk) AS primeira_compra,
       CASE WHEN dt_venda = primeira_compra THEN 'Novo' ELSE 'Recorrente' END AS novo_recorrente
FROM sales
