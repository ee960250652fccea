-- Columns of the four recreated typed tables, in file order.
SELECT * FROM (VALUES
    ('customers', 'customer_id', 1, 'string'),
    ('customers', 'first_name', 2, 'string'),
    ('customers', 'last_name', 3, 'string'),
    ('customers', 'date_of_birth', 4, 'date'),
    ('customers', 'email', 5, 'string'),
    ('customers', 'phone_number', 6, 'string'),
    ('customers', 'creation_date', 7, 'date'),
    ('customers', 'life_event', 8, 'string'),
    ('loan_applications', 'application_id', 1, 'string'),
    ('loan_applications', 'customer_id', 2, 'string'),
    ('loan_applications', 'application_date', 3, 'date'),
    ('loan_applications', 'product_type', 4, 'string'),
    ('loan_applications', 'sub_product', 5, 'string'),
    ('loan_applications', 'loan_amount', 6, 'decimal(10,2)'),
    ('loan_applications', 'description', 7, 'string'),
    ('loan_applications', 'application_status', 8, 'string'),
    ('loan_applications', 'approval_date', 9, 'date'),
    ('loan_applications', 'disbursement_date', 10, 'date'),
    ('loan_applications', 'application_channel', 11, 'string'),
    ('loan_applications', 'marketing_cost', 12, 'decimal(10,2)'),
    ('loan_repayments', 'repayment_id', 1, 'string'),
    ('loan_repayments', 'loan_id', 2, 'string'),
    ('loan_repayments', 'repayment_date', 3, 'date'),
    ('loan_repayments', 'amount_due', 4, 'decimal(10,2)'),
    ('loan_repayments', 'amount_paid', 5, 'decimal(10,2)'),
    ('loan_repayments', 'payment_status', 6, 'string'),
    ('loan_repayments', 'days_past_due', 7, 'bigint'),
    ('marketing_costs', 'cost_id', 1, 'string'),
    ('marketing_costs', 'channel', 2, 'string'),
    ('marketing_costs', 'product_type', 3, 'string'),
    ('marketing_costs', 'cost_per_lead', 4, 'decimal(10,2)')
) AS t(table_name, column_name, position, data_type)
