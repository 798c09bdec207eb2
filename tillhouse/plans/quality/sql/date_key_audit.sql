-- Implausible date keys by the first rule they break.
WITH checked AS (
    SELECT CASE WHEN length(data_sk::VARCHAR) != 8 THEN 1
                WHEN data_sk NOT BETWEEN 19000101 AND 21001231 THEN 2
                WHEN try_strptime(data_sk::VARCHAR, '%Y%m%d') IS NULL THEN 3 END AS fault
    FROM fato_vendas
    WHERE data_sk IS NOT NULL
)
SELECT count(*) AS verificadas, count(*) FILTER (fault = 1) AS tamanho_errado, count(*) FILTER (fault = 2) AS fora_da_faixa,
       count(*) FILTER (fault = 3) AS data_inexistente, count(fault) AS inconsistencias
FROM checked
