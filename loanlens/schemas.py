"""Table layouts and value lists of the lending data.

Two schema families exist.  The *typed* family is the canonical one: dates are
dates and money is ``decimal(10,2)``.  The *legacy* family is what the older
system exports: every date is text, customers use ``phone`` and
``registration_date``, and applications have ten columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
WIDE_MONEY = T.DecimalType(38, 9)


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema([
    ("customer_id", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("date_of_birth", T.DateType()),
    ("email", T.StringType()),
    ("phone_number", T.StringType()),
    ("creation_date", T.DateType()),
    ("life_event", T.StringType()),
])

LOAN_APPLICATIONS = _schema([
    ("application_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("application_date", T.DateType()),
    ("product_type", T.StringType()),
    ("sub_product", T.StringType()),
    ("loan_amount", MONEY),
    ("description", T.StringType()),
    ("application_status", T.StringType()),
    ("approval_date", T.DateType()),
    ("disbursement_date", T.DateType()),
    ("application_channel", T.StringType()),
    ("marketing_cost", MONEY),
])

LOAN_REPAYMENTS = _schema([
    ("repayment_id", T.StringType()),
    ("loan_id", T.StringType()),
    ("repayment_date", T.DateType()),
    ("amount_due", MONEY),
    ("amount_paid", MONEY),
    ("payment_status", T.StringType()),
    ("days_past_due", T.LongType()),
])

MARKETING_COSTS = _schema([
    ("cost_id", T.StringType()),
    ("channel", T.StringType()),
    ("product_type", T.StringType()),
    ("cost_per_lead", MONEY),
])

TYPED_TABLES: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "loan_applications": LOAN_APPLICATIONS,
    "loan_repayments": LOAN_REPAYMENTS,
    "marketing_costs": MARKETING_COSTS,
}

LEGACY_CUSTOMERS = _schema([
    ("customer_id", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("date_of_birth", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("registration_date", T.StringType()),
    ("life_event", T.StringType()),
])

LEGACY_APPLICATIONS = _schema([
    ("application_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("application_date", T.StringType()),
    ("product_type", T.StringType()),
    ("loan_amount", MONEY),
    ("application_status", T.StringType()),
    ("application_channel", T.StringType()),
    ("marketing_cost", MONEY),
    ("approval_date", T.StringType()),
    ("disbursement_date", T.StringType()),
])

LEGACY_REPAYMENTS = _schema([
    ("repayment_id", T.StringType()),
    ("loan_id", T.StringType()),
    ("repayment_date", T.StringType()),
    ("amount_due", MONEY),
    ("amount_paid", MONEY),
    ("payment_status", T.StringType()),
    ("days_past_due", T.IntegerType()),
])

# Legacy table name -> (file name prefix, layout).  Export files are named
# <table>_<YYYYMM>_<batch>.csv.
LEGACY_TABLES: dict[str, T.StructType] = {
    "customers": LEGACY_CUSTOMERS,
    "loan_applications": LEGACY_APPLICATIONS,
    "loan_repayments": LEGACY_REPAYMENTS,
}

LEGACY_EXPORT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

APPLICATION_EXPORT_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Value lists used by the generator and the quality checks.

# Life events a customer may report, in the generator's order (NULL is the
# fourteenth outcome).
LIFE_EVENTS = [
    "Marriage", "New Job", "Relocation", "Retirement", "New Child", "Graduation",
    "Home Purchase", "Starting Business", "Divorce", "Career Change", "Empty Nest",
    "Medical Event", "Inheritance",
]

# Marketing channels and loan products of the cost grid.
CHANNELS = ["Social Media", "Email", "Search", "Display", "Partner"]
PRODUCTS = [
    "Personal Loan", "Auto Loan", "Home Loan", "Credit Card", "Business Loan",
    "Student Loan", "Debt Consolidation Loan", "Home Equity Loan",
]

# Sub-products offered under each product.
SUB_PRODUCTS: dict[str, list[str]] = {
    "Personal Loan": ["Debt Consolidation", "Home Improvement", "Medical Expenses", "Wedding", "Vacation"],
    "Auto Loan": ["New Vehicle", "Used Vehicle", "Refinance", "Lease Buyout"],
    "Home Loan": ["Purchase", "Refinance", "Construction", "FHA", "VA"],
    "Credit Card": ["Rewards", "Cash Back", "Travel", "Business", "Student"],
    "Business Loan": ["Working Capital", "Equipment", "Expansion", "Inventory", "Startup"],
    "Student Loan": ["Undergraduate", "Graduate", "Professional", "Refinance"],
    "Debt Consolidation Loan": ["Credit Card", "Personal Loans", "Medical Debt", "Mixed Debt"],
    "Home Equity Loan": ["Fixed Rate", "HELOC", "Cash Out", "Home Improvement"],
}

# Canonical status spellings and the generator's probabilities.
APPLICATION_STATUSES = ["Approved", "Rejected", "Pending"]
APPLICATION_STATUS_WEIGHTS = [0.7, 0.2, 0.1]
PAYMENT_STATUSES = ["Paid", "Late", "Defaulted"]
PAYMENT_STATUS_WEIGHTS = [0.80, 0.15, 0.05]
