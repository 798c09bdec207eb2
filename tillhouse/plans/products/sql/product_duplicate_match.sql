-- Products that share at least four fifths of their words, by brute force.
WITH products AS (
    SELECT cod_produto, list_distinct(regexp_extract_all(lower(nfc_normalize(descricao)), '[\p{L}\p{Nd}]+')) AS word_set
    FROM (SELECT DISTINCT ON (cod_produto) * FROM dim_produto WHERE ativo ORDER BY cod_produto, produto_sk DESC)
), words AS (
    SELECT cod_produto, len(word_set) AS size, unnest(word_set) AS word FROM products
)
SELECT a.cod_produto AS cod_produto_a, b.cod_produto AS cod_produto_b, count(*) / (a.size + b.size - count(*)) AS similaridade
FROM words a JOIN words b ON a.word = b.word AND a.cod_produto < b.cod_produto
GROUP BY a.cod_produto, b.cod_produto, a.size, b.size
HAVING count(*) * 5 >= (a.size + b.size - count(*)) * 4
