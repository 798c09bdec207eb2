-- Each stored value with the commonest spelling of the same meaning.
WITH stored(campo, sk, valor_original) AS (
    SELECT 'categoria', produto_sk, categoria FROM dim_produto
    UNION ALL SELECT 'regiao', vendedor_sk, regiao FROM dim_vendedor
    UNION ALL SELECT 'cidade', fornecedor_sk, cidade FROM dim_fornecedor
    UNION ALL SELECT 'uf', fornecedor_sk, uf FROM dim_fornecedor
), spelled AS (
    SELECT *, nullif(regexp_replace(trim(nfc_normalize(valor_original), ' '), ' +', ' ', 'g'), '') AS spelling FROM stored
)
SELECT campo, sk, valor_original,
       first_value(spelling) OVER (PARTITION BY campo, lower(spelling) ORDER BY held DESC, spelling) AS valor
FROM (SELECT *, count(*) OVER (PARTITION BY campo, spelling) AS held FROM spelled)
