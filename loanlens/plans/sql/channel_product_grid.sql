-- Every pairing of a distinct channel with a distinct product of the cost grid.
SELECT ch.channel, p.product_type
FROM (SELECT DISTINCT channel FROM marketing_costs) ch
CROSS JOIN (SELECT DISTINCT product_type FROM marketing_costs) p
