-- The product dimension after a merge on 2024-07-01.
WITH changed AS (
    SELECT s.*
    FROM (SELECT DISTINCT ON (cod_produto) * FROM stg_produto ORDER BY cod_produto, dt_carga DESC) s
    LEFT JOIN (SELECT DISTINCT ON (cod_produto) * FROM dim_produto WHERE ativo ORDER BY cod_produto, produto_sk DESC) d
        USING (cod_produto)
    WHERE d.produto_sk IS NULL
       OR [concat(s.descricao), concat(s.categoria), concat(s.preco)]
       != [concat(d.descricao), concat(d.categoria), concat(d.preco_atual)]
)
SELECT produto_sk, cod_produto, descricao, categoria, preco_atual, dt_inicio,
       CASE WHEN closes THEN DATE '2024-07-01' ELSE dt_fim END AS dt_fim, ativo AND NOT closes AS ativo,
       lower(hex(hash_attr)) AS hash_attr
FROM (SELECT *, ativo AND cod_produto IN (SELECT cod_produto FROM changed) AS closes FROM dim_produto)
UNION ALL
SELECT (SELECT coalesce(max(produto_sk), 0) FROM dim_produto) + row_number() OVER (ORDER BY cod_produto),
       cod_produto, descricao, categoria, preco, DATE '2024-07-01', NULL, true,
       md5(concat(descricao, '|', categoria, '|', preco))
FROM changed
