-- Each delivery once, with the first of three runs that sees it.
SELECT DISTINCT *,
       CASE WHEN dt_carga <= TIMESTAMP '2024-06-10 02:00:00' THEN 1
            WHEN dt_carga <= TIMESTAMP '2024-06-20 02:00:00' THEN 2 ELSE 3 END AS execucao
FROM stg_vendas
WHERE dt_carga <= TIMESTAMP '2024-07-01 02:00:00'
