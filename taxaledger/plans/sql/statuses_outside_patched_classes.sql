SELECT * FROM bdc WHERE classe IS NULL OR classe NOT IN ('Aves', 'Mammalia', 'Amphibia')
