"""Secrets in versioned texts, by an incremental blob ledger.

Every version of a text is addressed by its content.  The ledger records which
rule versions have been run over which blob and what they found, so a text is
scanned once, however many paths or versions hold it, and a new rule version
scans only what it has not seen.  Findings are joined back to all paths.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.texts import id_and_text, map_tuples
from loanlens.session import cut_lineage

#: One row per blob and scan: the rule versions run over it, and what they found.
LEDGER = "blob binary, rules array<string>, spans array<struct<rule: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern``, if ``group`` has ``least`` characters.

    One of ``keywords`` must occur in the lower-cased text; none means that the pattern always runs.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1
    keywords: tuple[str, ...] = ()
    any_case: bool = False

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


#: In the order in which kinds are listed where spans start together.
RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6, ("password", "passwd", "secret", "token", "apikey", "api_key"), True),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20, ("akia",)),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", keywords=("private key-----",)),
    Rule("code_host", 1, r"gh[oprsu]_[A-Za-z0-9]{36,}", keywords=("gho_", "ghp_", "ghr_", "ghs_", "ghu_")),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", keywords=("eyj",)),
)
BASE_KINDS = ("assign", "access", "hex")


def find_spans(text: str, lowered: str, rule: Rule) -> list[tuple[int, int]]:
    """Code-point spans, end exclusive, of one rule's matches."""
    if rule.keywords and not any(word in lowered for word in rule.keywords):
        return []
    flags = re.ASCII | (re.IGNORECASE if rule.any_case else 0)
    return [match.span() for match in re.finditer(rule.pattern, text, flags)
            if len(match[rule.group]) >= rule.least]


def address_blobs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``blob``, the SHA-256 digest of its text (null: empty)."""
    return id_and_text(docs).select("doc_id", _address(F.col("text")).alias("blob"))


def _address(text) -> F.Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER)


def scan_unseen(docs: DataFrame, paths: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger entries for the blob and rule-version pairs that ``ledger`` lacks.

    ``paths`` are the addressed blobs of ``docs``.  The text of a blob is read
    from one of its paths.  Paths may be null or hold several texts.
    """
    current = F.array(*[F.lit(rule.name) for rule in rules])
    seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    unseen = (paths.groupBy("blob").agg(F.min("doc_id").alias("path"))
              .join(seen, "blob", "left")
              .select("blob", "path", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>")))
                      .alias("missing"))
              .where(F.size("missing") > 0))
    texts = id_and_text(docs).withColumn("address", _address(F.col("text")))
    same_text = (F.col("blob") == F.col("address")) & F.col("path").eqNullSafe(F.col("doc_id"))
    todo = unseen.join(texts, same_text).select("blob", "text", "missing")

    def rows_of(batches):
        for batch in batches:
            for blob, text, missing in zip(*batch.columns):
                text, missing = text.as_py() or "", missing.as_py()
                lowered = text.lower()
                yield blob.as_py(), missing, [
                    {"rule": rule.name, "start": start, "end": end}
                    for rule in rules if rule.name in missing for start, end in find_spans(text, lowered, rule)]

    return map_tuples(todo, empty_ledger(docs.sparkSession).schema, rows_of).dropDuplicates(["blob", "rules"])


def scan_secrets(docs: DataFrame, ledger: DataFrame | None = None,
                 rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Secrets at every path, and the ledger brought up to date.

    The first frame has one row per input row: ``doc_id`` and ``spans`` (array
    of rule, start, end; code points, end exclusive), ordered by start and then
    as the rules are listed.  Null texts equal empty ones and have no spans.
    Rows without ``doc_id``, or sharing one, each get the spans of their own text.
    Append the new ledger rows to storage to make the next scan incremental.
    """
    paths = cut_lineage(address_blobs(docs))
    ledger = empty_ledger(docs.sparkSession) if ledger is None else ledger
    ledger = ledger.unionByName(cut_lineage(scan_unseen(docs, paths, ledger, rules)))
    order = F.array(*[F.lit(rule.name) for rule in rules])
    found = (ledger.where(F.size("spans") > 0).select("blob", F.explode("spans").alias("span"))
             .where(F.array_contains(order, F.col("span.rule"))).distinct()
             .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(
                 F.col("span.start").alias("start"), F.array_position(order, F.col("span.rule")).alias("listed"),
                 F.col("span.end").alias("end"), F.col("span.rule").alias("rule")))).alias("ordered")))
    spans = F.transform(F.coalesce("ordered", F.array().cast(found.schema["ordered"].dataType)),
                        lambda span: F.struct(span["rule"].alias("rule"), span["start"].alias("start"),
                                              span["end"].alias("end")))
    return paths.join(found, "blob", "left").select("doc_id", spans.alias("spans")), ledger
