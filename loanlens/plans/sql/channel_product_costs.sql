-- Booked marketing cost per application against the grid's cost per lead.
SELECT g.channel, g.product_type, g.cost_per_lead,
       COUNT(a.application_id) AS applications,
       COALESCE(SUM(a.marketing_cost), 0) AS total_marketing_cost,
       AVG(a.marketing_cost) AS avg_marketing_cost,
       AVG(a.marketing_cost) - g.cost_per_lead AS cost_gap
FROM marketing_costs g
LEFT JOIN loan_applications a ON a.application_channel = g.channel AND a.product_type = g.product_type
GROUP BY g.cost_id, g.channel, g.product_type, g.cost_per_lead
