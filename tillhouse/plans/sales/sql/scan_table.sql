-- The whole fact.
SELECT * FROM fato_vendas
