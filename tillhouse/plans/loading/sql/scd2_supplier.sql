-- The supplier dimension after a merge on 2024-07-01.
WITH changed AS (
    SELECT s.*
    FROM (SELECT DISTINCT ON (cod_fornecedor) * FROM stg_fornecedor ORDER BY cod_fornecedor, dt_carga DESC) s
    LEFT JOIN (SELECT DISTINCT ON (cod_fornecedor) * FROM dim_fornecedor WHERE ativo ORDER BY cod_fornecedor, fornecedor_sk DESC) d
        USING (cod_fornecedor)
    WHERE d.fornecedor_sk IS NULL
       OR [concat(s.nome_fornecedor), concat(s.cnpj), concat(s.cidade), concat(s.uf)]
       != [concat(d.nome_fornecedor), concat(d.cnpj), concat(d.cidade), concat(d.uf)]
)
SELECT fornecedor_sk, cod_fornecedor, nome_fornecedor, cnpj, cidade, uf, dt_inicio,
       CASE WHEN closes THEN DATE '2024-07-01' ELSE dt_fim END AS dt_fim, ativo AND NOT closes AS ativo,
       lower(hex(hash_attr)) AS hash_attr
FROM (SELECT *, ativo AND cod_fornecedor IN (SELECT cod_fornecedor FROM changed) AS closes FROM dim_fornecedor)
UNION ALL
SELECT (SELECT coalesce(max(fornecedor_sk), 0) FROM dim_fornecedor) + row_number() OVER (ORDER BY cod_fornecedor),
       cod_fornecedor, nome_fornecedor, cnpj, cidade, uf, DATE '2024-07-01', NULL, true,
       md5(concat(nome_fornecedor, '|', cnpj, '|', cidade, '|', uf))
FROM changed
