-- Delivered sales against their facts, per day and outcome.
WITH sales AS (
    SELECT *, (qtde * valor_unitario::DECIMAL(28, 2))::DECIMAL(29, 2) AS sent
    FROM (SELECT DISTINCT ON (cod_venda) * FROM stg_vendas ORDER BY cod_venda, dt_carga DESC)
), compared AS (
    SELECT dt_venda, sent, sum(vl_total) AS loaded,
           CASE WHEN count(fato_id) = 0 THEN 'AUSENTE'
                WHEN count(fato_id) > 1 THEN 'DUPLICADA'
                WHEN bool_and(s.qtde IS NOT DISTINCT FROM f.qtde AND s.valor_unitario IS NOT DISTINCT FROM f.valor_unitario
                              AND strftime(dt_venda, '%Y%m%d')::INT IS NOT DISTINCT FROM data_sk) THEN 'CONFERE'
                ELSE 'DIVERGENTE' END AS situacao
    FROM sales s LEFT JOIN fato_vendas f ON cod_venda = cod_venda_origem
    GROUP BY cod_venda, dt_venda, sent
)
SELECT dt_venda, situacao, count(*) AS vendas, coalesce(sum(sent), 0) AS valor_origem, coalesce(sum(loaded), 0) AS valor_fato,
       valor_origem - valor_fato AS diferenca
FROM compared
GROUP BY dt_venda, situacao
