SELECT * FROM {{indicator_cells}} WHERE regne IN ('Animalia', 'Plantae')
