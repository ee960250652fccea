-- The product and channel domains of the cost grid.
SELECT DISTINCT 'product_type' AS domain, product_type AS value FROM marketing_costs
UNION
SELECT DISTINCT 'channel', channel FROM marketing_costs
