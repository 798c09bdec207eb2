-- The customer dimension with an initial, tokens and a birth year.
SELECT cliente_sk, cod_cliente, nullif(trim(nome, ' '), '')[1] || '***' AS nome_mascarado,
       sha256('demo:' || nullif(regexp_replace(cpf, '[^0-9]', '', 'g'), '')) AS cpf_token,
       sha256('demo:' || nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''))
           AS email_token,
       year(dt_nascimento)::INT AS ano_nascimento, dt_inicio, dt_fim, ativo
FROM dim_cliente
