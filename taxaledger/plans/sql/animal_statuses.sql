SELECT * FROM bdc WHERE regne = 'Animalia'
