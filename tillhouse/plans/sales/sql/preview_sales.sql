-- The five first facts.
SELECT * FROM fato_vendas ORDER BY fato_id LIMIT 5
