-- Repayments of approved loans with product, customer name and customer id.
SELECT r.*, a.product_type, c.first_name, c.last_name, c.customer_id
FROM loan_repayments r
JOIN loan_applications a ON a.application_id = r.loan_id AND a.application_status = 'Approved'
JOIN customers c ON c.customer_id = a.customer_id
