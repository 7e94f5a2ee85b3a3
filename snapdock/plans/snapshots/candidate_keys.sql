-- The minimal unique column sets of the stock, found by grouping it by every set. A set is a bit mask.
WITH stock AS (SELECT DISTINCT s.* FROM stock_snapshots s JOIN snapshot_log USING (snapshot_id) WHERE complete),
columns AS (
    SELECT unnest(['site_code', 'bin_code', 'shelf_no', 'article_code', 'lot_code', 'quantity', 'counted_on']) AS name,
           unnest([64, 32, 16, 8, 4, 2, 1]) AS bit,
           unnest([count(site_code) < count(*),
                   count(bin_code) < count(*),
                   count(shelf_no) < count(*),
                   count(article_code) < count(*),
                   count(lot_code) < count(*),
                   count(quantity) < count(*),
                   count(counted_on) < count(*)]) AS has_nulls
    FROM stock
),
repeated AS (
    SELECT DISTINCT 127 - grouping(site_code, bin_code, shelf_no, article_code, lot_code, quantity, counted_on) AS mask
    FROM stock GROUP BY snapshot_id, CUBE (site_code, bin_code, shelf_no, article_code, lot_code, quantity, counted_on)
    HAVING count(*) > 1
),
unique_sets AS (SELECT range AS mask FROM range(1, 128) EXCEPT SELECT mask FROM repeated)
SELECT string_agg(name, ',' ORDER BY bit DESC) AS key_columns, CAST(count(*) AS INTEGER) AS n_columns,
       bool_or(has_nulls) AS has_nulls
FROM unique_sets u JOIN columns ON u.mask & bit <> 0
WHERE NOT EXISTS (
    SELECT 1 FROM unique_sets smaller WHERE smaller.mask & u.mask = smaller.mask AND smaller.mask <> u.mask)
GROUP BY u.mask
