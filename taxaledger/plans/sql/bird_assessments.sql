SELECT * FROM lrn_birds WHERE rang <> 'POP'
