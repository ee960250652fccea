"""Borrowers who belong together by their contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import trimmed
from loanlens.operators.components import connected_groups
from loanlens.operators.joins import approved_loans
from loanlens.plans.portfolio import SUM_TYPE

#: Digits that identify a phone number, whatever country code precedes them.
PHONE_DIGITS = 10


def contact_details(customers: DataFrame) -> DataFrame:
    """``customer_id`` and ``contact``, once for every email and phone number of a customer.

    Emails are compared without case and outer white space, phone numbers by
    their last ten digits before an extension.
    """
    email = F.lower(trimmed("email"))
    digits = F.regexp_replace(F.regexp_replace("phone_number", "(?s)[xX].*", ""), "[^0-9]", "")
    contacts = F.array(F.when(email != "", F.concat(F.lit("email "), email)),
                       F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("phone "), F.right(digits, F.lit(PHONE_DIGITS)))))
    return (customers.where("customer_id IS NOT NULL").select("customer_id", F.explode(contacts).alias("contact"))
            .where("contact IS NOT NULL").distinct())


def connected_borrowers(customers: DataFrame, apps: DataFrame) -> DataFrame:
    """Customers who share contact details, directly or through others, with the approved loans of their group.

    Every customer is linked to the least one with the same contact, so a
    contact shared by many gives one link each and no pairs.  Repeated rows
    change nothing.
    """
    contacts = contact_details(customers)
    least = contacts.groupBy("contact").agg(F.min("customer_id").alias("b"), F.count(F.lit(1)).alias("sharing"))
    links = contacts.join(least.where("sharing > 1"), "contact").select(F.col("customer_id").alias("a"), "b")
    members = connected_groups(links).withColumnRenamed("member", "customer_id")

    loans = approved_loans(apps).distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").alias("amount"))
    groups = members.join(loans, "customer_id", "left").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_customers"), F.coalesce(F.sum("loans"), F.lit(0)).alias("group_loans"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_TYPE).alias("group_loan_amount"))
    return members.join(groups, "group_id").select(
        "customer_id", "group_id", "group_customers", "group_loans", "group_loan_amount")
