SELECT * FROM ($ranged_births) WHERE birth_stamp >= TIMESTAMP '1987-07-01' AND birth_stamp < TIMESTAMP '1991-01-01'
