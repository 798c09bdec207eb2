-- Changes of each attribute from one version to the next, per month.
WITH attributes AS (
    SELECT 'Cliente' AS dimensao, cod_cliente AS codigo, cliente_sk AS sk, dt_inicio,
           unnest(['nome', 'cpf', 'email', 'dt_nascimento']) AS campo,
           unnest([concat(nome), concat(cpf), concat(email), concat(dt_nascimento)]) AS text
    FROM dim_cliente
    UNION ALL
    SELECT 'Produto' AS dimensao, cod_produto AS codigo, produto_sk AS sk, dt_inicio,
           unnest(['descricao', 'categoria', 'preco_atual']) AS campo,
           unnest([concat(descricao), concat(categoria), concat(preco_atual)]) AS text
    FROM dim_produto
    UNION ALL
    SELECT 'Vendedor' AS dimensao, cod_vendedor AS codigo, vendedor_sk AS sk, dt_inicio,
           unnest(['nome', 'regiao', 'dt_admissao']) AS campo,
           unnest([concat(nome), concat(regiao), concat(dt_admissao)]) AS text
    FROM dim_vendedor
    UNION ALL
    SELECT 'Fornecedor' AS dimensao, cod_fornecedor AS codigo, fornecedor_sk AS sk, dt_inicio,
           unnest(['nome_fornecedor', 'cnpj', 'cidade', 'uf']) AS campo,
           unnest([concat(nome_fornecedor), concat(cnpj), concat(cidade), concat(uf)]) AS text
    FROM dim_fornecedor
)
SELECT dimensao, campo, strftime(dt_inicio, '%Y%m')::INT AS ano_mes, count(*) AS mudancas,
       count(*) FILTER (lower(trim(text, ' ')) = lower(trim(earlier, ' '))) AS cosmeticas,
       count(*) FILTER (text = '') AS apagamentos
FROM (SELECT *, lag(text) OVER (PARTITION BY dimensao, codigo, campo ORDER BY dt_inicio, sk) AS earlier FROM attributes)
WHERE text != earlier
GROUP BY dimensao, campo, ano_mes
