-- Every stock code with its final description, category and flag.
SELECT * FROM coverage
