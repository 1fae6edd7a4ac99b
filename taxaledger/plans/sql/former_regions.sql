SELECT DISTINCT anc_reg AS region FROM dep WHERE anc_reg IS NOT NULL
