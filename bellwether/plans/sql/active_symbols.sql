SELECT id AS stock_id, marketsymbol FROM stocks WHERE NOT inactive
