-- Each customer row with each of its applications, customers without applications kept.
SELECT c.customer_id, c.first_name, c.last_name, c.life_event,
       a.application_id, a.application_status, a.loan_amount, a.marketing_cost
FROM customers c LEFT JOIN loan_applications a ON c.customer_id = a.customer_id
