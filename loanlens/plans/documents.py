"""Application forms as text documents, and the text helpers behind them.

A form holds a title, the applicant's personal details and the application
details with the description wrapped to 80 characters.  Everything is a
column expression over the joined application rows; documents are stored as
a Parquet dataset of ``(name, body)`` so that billions of forms do not become
billions of small files.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import format_currency, loan_description, strict_date, wrap_words
from loanlens.operators.joins import application_details
from loanlens.schemas import MONEY

TITLE = "LOAN APPLICATION FORM"
FOOTER = "INTERNAL USE ONLY - CONFIDENTIAL"
WRAP_WIDTH = 80
NAME_PREFIX = "loan_application_"
#: How the lines of a form begin: those before the description, and those after it.
HEAD_LABELS = [TITLE, "Personal Information", "Full Name: ", "Email: ", "Phone Number: ", "Application Details",
               "Application Date: ", "Product Type: ", "Sub-product: ", "Requested Amount: $", "Loan Description:"]
TAIL_LABELS = ["Application Channel: ", FOOTER]


def _text(c):
    """The value as text, NULL printing as empty text."""
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def form_body(width: int = WRAP_WIDTH):
    """The body of one application form, lines joined by a newline."""
    amount = F.coalesce(F.format_number(F.col("loan_amount"), 2), F.lit(""))
    description = F.coalesce(wrap_words("description", width), F.array().cast("array<string>"))
    head = F.array(
        F.lit(TITLE),
        F.lit("Personal Information"),
        F.concat(F.lit("Full Name: "), _text("first_name"), F.lit(" "), _text("last_name")),
        F.concat(F.lit("Email: "), _text("email")),
        F.concat(F.lit("Phone Number: "), _text("phone_number")),
        F.lit("Application Details"),
        F.concat(F.lit("Application Date: "), F.coalesce(F.date_format("application_date", "yyyy-MM-dd"), F.lit(""))),
        F.concat(F.lit("Product Type: "), _text("product_type")),
        F.concat(F.lit("Sub-product: "), _text("sub_product")),
        F.concat(F.lit("Requested Amount: $"), amount),
        F.lit("Loan Description:"),
    )
    tail = F.array(F.concat(F.lit("Application Channel: "), _text("application_channel")), F.lit(FOOTER))
    return F.array_join(F.concat(head, description, tail), "\n")


def application_documents(apps: DataFrame, customers: DataFrame, width: int = WRAP_WIDTH) -> DataFrame:
    """One form per application row joined to its customer; identical forms count once."""
    details = application_details(apps, customers)
    docs = details.select("application_id",
                          F.concat(F.lit("loan_application_"), F.col("application_id")).alias("name"),
                          form_body(width).alias("body"))
    return docs.distinct()


def wrap_descriptions(apps: DataFrame, width: int = WRAP_WIDTH) -> DataFrame:
    """Each non-null description broken into lines of at most ``width`` characters."""
    return (apps.where(F.col("description").isNotNull())
            .select("application_id", wrap_words("description", width).alias("lines")))


def fill_missing_descriptions(apps: DataFrame) -> DataFrame:
    """The standard sentence for every application whose description is NULL or blank."""
    missing = F.col("description").isNull() | F.col("description").rlike(r"^\s*$")
    return apps.where(missing).select(
        "application_id", loan_description("sub_product", "product_type", "loan_amount").alias("description"))


def format_requested_amount(apps: DataFrame) -> DataFrame:
    """Each application's loan amount as ``$1,234.50`` text."""
    return apps.select("application_id", format_currency("loan_amount").alias("amount_text"))


def store_documents(docs: DataFrame, path: str) -> str:
    """Overwrite the document store at ``path`` with one entry per name.

    Documents sharing a name are stored once (the greatest body wins, so the
    choice is deterministic).  The store is a Parquet dataset of ``(name,
    body)``.
    """
    once = docs.groupBy("name").agg(F.max("body").alias("body"))
    once.write.mode("overwrite").parquet(path)
    return path


def scan_documents(store: DataFrame) -> DataFrame:
    """One metadata row per stored document: its name and body size in UTF-8 bytes."""
    return store.select("name", F.octet_length("body").cast("bigint").alias("length"))


def follows_form(body="body") -> Column:
    """Whether a document has all the lines of an application form, in order."""
    lines = F.split(body, "\n", -1)
    checks = [F.get(lines, F.lit(place)).startswith(label) for place, label in enumerate(HEAD_LABELS)]
    checks += [F.try_element_at(lines, F.lit(place - len(TAIL_LABELS))).startswith(label)
               for place, label in enumerate(TAIL_LABELS)]
    long_enough = F.size(lines) >= len(HEAD_LABELS) + len(TAIL_LABELS)
    return F.coalesce(reduce(and_, checks, long_enough), F.lit(False))


def read_forms(docs: DataFrame) -> DataFrame:
    """The fields of every document that follows the form, from its name and text alone.

    Fields are read as printed; empty ones are null.  A date or amount that
    isn't one is null, too.
    """
    lines = F.split("body", "\n", -1)

    def field(place: int, labels: list[str]) -> Column:
        line = F.try_element_at("lines", F.lit(place + 1 if labels is HEAD_LABELS else place - len(labels)))
        return F.nullif(F.substr(line, F.lit(len(labels[place]) + 1)), F.lit(""))

    head = {label: field(place, HEAD_LABELS) for place, label in enumerate(HEAD_LABELS)}
    described = F.size("lines") - len(HEAD_LABELS) - len(TAIL_LABELS)
    description = F.array_join(F.slice("lines", F.lit(len(HEAD_LABELS) + 1), described), " ")
    return docs.where(follows_form()).select("name", lines.alias("lines")).select(
        F.regexp_replace("name", f"^{NAME_PREFIX}", "").alias("application_id"),
        head["Full Name: "].alias("full_name"), head["Email: "].alias("email"),
        head["Phone Number: "].alias("phone_number"), strict_date(head["Application Date: "]).alias("application_date"),
        head["Product Type: "].alias("product_type"), head["Sub-product: "].alias("sub_product"),
        F.regexp_replace(head["Requested Amount: $"], ",", "").try_cast(MONEY).alias("requested_amount"),
        F.when(described > 0, description).alias("description"),
        field(0, TAIL_LABELS).alias("application_channel"))
