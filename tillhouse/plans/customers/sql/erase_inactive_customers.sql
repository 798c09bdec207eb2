-- The customer dimension without the personal data of those who have not bought since 2023-07-01.
WITH erased AS (
    SELECT cod_cliente FROM dim_cliente WHERE dt_inicio < DATE '2023-07-01'
    EXCEPT SELECT cod_cliente FROM stg_vendas WHERE dt_venda BETWEEN DATE '2023-07-01' AND DATE '2050-12-31'
    EXCEPT SELECT cod_cliente FROM fato_vendas JOIN dim_cliente USING (cliente_sk)
           WHERE CASE WHEN data_sk BETWEEN 20000101 AND 20501231 THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END
                 >= DATE '2023-07-01'
)
SELECT * REPLACE (if(apagado, NULL, nome) AS nome, if(apagado, NULL, cpf) AS cpf, if(apagado, NULL, email) AS email,
                  if(apagado, NULL, dt_nascimento) AS dt_nascimento,
                  if(apagado, md5('|||'), lower(hex(hash_attr))) AS hash_attr)
FROM (SELECT *, cod_cliente IN (FROM erased) AS apagado FROM dim_cliente)
