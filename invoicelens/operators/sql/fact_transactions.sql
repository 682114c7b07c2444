-- Line-grain fact.
SELECT * FROM fact
