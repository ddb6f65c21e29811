-- Ids that occur in more than one row of their dimension list.
WITH d AS (
  SELECT 'store' AS kind, id, pos, name FROM pos_stores
  UNION ALL SELECT 'clerk', id, pos, name FROM pos_clerks
  UNION ALL SELECT 'product', id, pos, name FROM pos_products
)
SELECT kind, id, count(*) AS entries, list_sort(list(pos)) AS positions,
       list_sort(list(DISTINCT name)) AS names
FROM d GROUP BY kind, id HAVING count(*) > 1
