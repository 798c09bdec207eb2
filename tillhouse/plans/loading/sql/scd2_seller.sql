-- The seller dimension after a merge on 2024-07-01.
WITH changed AS (
    SELECT s.*
    FROM (SELECT DISTINCT ON (cod_vendedor) * FROM stg_vendedor ORDER BY cod_vendedor, dt_carga DESC) s
    LEFT JOIN (SELECT DISTINCT ON (cod_vendedor) * FROM dim_vendedor WHERE ativo ORDER BY cod_vendedor, vendedor_sk DESC) d
        USING (cod_vendedor)
    WHERE d.vendedor_sk IS NULL
       OR [concat(s.nome), concat(s.regiao), concat(s.dt_admissao)]
       != [concat(d.nome), concat(d.regiao), concat(d.dt_admissao)]
)
SELECT vendedor_sk, cod_vendedor, nome, regiao, dt_admissao, dt_inicio,
       CASE WHEN closes THEN DATE '2024-07-01' ELSE dt_fim END AS dt_fim, ativo AND NOT closes AS ativo,
       lower(hex(hash_attr)) AS hash_attr
FROM (SELECT *, ativo AND cod_vendedor IN (SELECT cod_vendedor FROM changed) AS closes FROM dim_vendedor)
UNION ALL
SELECT (SELECT coalesce(max(vendedor_sk), 0) FROM dim_vendedor) + row_number() OVER (ORDER BY cod_vendedor),
       cod_vendedor, nome, regiao, dt_admissao, DATE '2024-07-01', NULL, true,
       md5(concat(nome, '|', regiao, '|', dt_admissao))
FROM changed
