-- Baskets of the store at list position 7, matched on the nested store id.
SELECT * FROM pos_baskets WHERE store.id = (SELECT id FROM pos_stores WHERE pos = 7)
