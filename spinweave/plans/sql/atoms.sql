SELECT DISTINCT * FROM structures
