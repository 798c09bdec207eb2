-- The customer dimension after a merge on 2024-07-01.
WITH changed AS (
    SELECT s.*
    FROM (SELECT DISTINCT ON (cod_cliente) * FROM stg_cliente ORDER BY cod_cliente, dt_carga DESC) s
    LEFT JOIN (SELECT DISTINCT ON (cod_cliente) * FROM dim_cliente WHERE ativo ORDER BY cod_cliente, cliente_sk DESC) d
        USING (cod_cliente)
    WHERE d.cliente_sk IS NULL
       OR [concat(s.nome), concat(s.cpf), concat(s.email), concat(s.dt_nascimento)]
       != [concat(d.nome), concat(d.cpf), concat(d.email), concat(d.dt_nascimento)]
)
SELECT cliente_sk, cod_cliente, nome, cpf, email, dt_nascimento, dt_inicio,
       CASE WHEN closes THEN DATE '2024-07-01' ELSE dt_fim END AS dt_fim, ativo AND NOT closes AS ativo,
       lower(hex(hash_attr)) AS hash_attr
FROM (SELECT *, ativo AND cod_cliente IN (SELECT cod_cliente FROM changed) AS closes FROM dim_cliente)
UNION ALL
SELECT (SELECT coalesce(max(cliente_sk), 0) FROM dim_cliente) + row_number() OVER (ORDER BY cod_cliente),
       cod_cliente, nome, cpf, email, dt_nascimento, DATE '2024-07-01', NULL, true,
       md5(concat(nome, '|', cpf, '|', email, '|', dt_nascimento))
FROM changed
