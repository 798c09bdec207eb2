-- The product dimension after every delivered change.
WITH delivered AS (
    SELECT DISTINCT *, [concat(descricao), concat(categoria), concat(preco)] AS state FROM stg_produto
), stored AS (
    SELECT cod_produto, [concat(descricao), concat(categoria), concat(preco_atual)] AS stored_state
    FROM (SELECT DISTINCT ON (cod_produto) * FROM dim_produto WHERE ativo ORDER BY cod_produto, produto_sk DESC)
), changes AS (
    FROM delivered LEFT JOIN stored USING (cod_produto)
    QUALIFY state IS DISTINCT FROM coalesce(lag(state) OVER (PARTITION BY cod_produto ORDER BY dt_carga), stored_state)
)
SELECT produto_sk, cod_produto, descricao, categoria, preco_atual, dt_inicio,
       CASE WHEN ativo AND closed IS NOT NULL THEN closed ELSE dt_fim END AS dt_fim, ativo AND closed IS NULL AS ativo
FROM dim_produto LEFT JOIN (SELECT cod_produto, min(dt_carga)::DATE AS closed FROM changes GROUP BY ALL) USING (cod_produto)
UNION ALL
SELECT (SELECT coalesce(max(produto_sk), 0) FROM dim_produto) + row_number() OVER (ORDER BY dt_carga, cod_produto),
       cod_produto, descricao, categoria, preco, dt_carga::DATE, (lead(dt_carga) OVER history)::DATE,
       lead(dt_carga) OVER history IS NULL
FROM changes
WINDOW history AS (PARTITION BY cod_produto ORDER BY dt_carga)
