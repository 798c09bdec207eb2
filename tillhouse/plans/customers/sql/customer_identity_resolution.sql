-- Every code with the lowest code it can reach through shared identifiers.
WITH RECURSIVE cleaned AS (
    SELECT cod_cliente, regexp_replace(cpf, '[^0-9]', '', 'g') AS tax_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (SELECT cod_cliente, cpf, email FROM dim_cliente UNION SELECT cod_cliente, cpf, email FROM stg_cliente)
), held AS (
    SELECT cod_cliente, min(cod_cliente) OVER (PARTITION BY identifier) AS lowest
    FROM (SELECT cod_cliente, tax_id AS identifier FROM cleaned WHERE length(tax_id) = 11 AND replace(tax_id, tax_id[1], '') != ''
          UNION SELECT cod_cliente, address FROM cleaned WHERE contains(address, '@'))
), links AS (
    FROM (SELECT cod_cliente AS a, lowest AS b FROM held UNION SELECT lowest, cod_cliente FROM held)
), reach AS (
    SELECT cod_cliente, cod_cliente AS other FROM cleaned
    UNION
    SELECT b, other FROM reach JOIN links ON a = cod_cliente WHERE other < b
)
SELECT cod_cliente, min(other) AS cod_mestre, count(*) OVER (PARTITION BY min(other)) AS codigos
FROM reach
GROUP BY cod_cliente
