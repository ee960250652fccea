"""The operators applied to the ``documents``, ``embeddings`` and ``pages`` tables of a folder.

Each job takes a Spark session and a table folder and returns its result
without texts: identifiers, counts and digests of what the operator made.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import (exact_dedup, jaccard_join, language_id, license_scan, line_dedup, main_text, packing,
                          secret_scan, source_mixing, substring_dedup, topk_search, vector_codes, whitening)
from loanlens.llm.texts import vocabulary_file
from loanlens.sources.tables import table_path


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per document that an earlier passage already has, and a digest of the rest."""
    found = substring_dedup.remove_repeated_passages(read_documents(spark, tables_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document that nearly repeat an earlier line, and a digest of the rest."""
    found = line_dedup.remove_repeated_lines(read_documents(spark, tables_dir))
    return found.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def top_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest-scoring other vectors for every twentieth embedding."""
    vectors = topk_search.quantise(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return topk_search.search_top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of secrets per document, the three base kinds apart."""
    found, _ = secret_scan.scan_secrets(read_documents(spark, tables_dir))
    kinds = F.transform("spans", lambda span: F.struct(
        F.split_part(span["rule"], F.lit(":"), F.lit(1)).alias("kind"), span["start"].alias("start"),
        span["end"].alias("end")))
    is_base = [F.lit(kind) for kind in secret_scan.BASE_KINDS]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("kinds", lambda span: span["kind"] == kind)).cast("long")

    base = F.filter("kinds", lambda span: span["kind"].isin(*is_base))
    return found.select("doc_id", kinds.alias("kinds")).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("kinds")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents tokenized and packed; one row per piece with a checksum of its tokens."""
    pieces = packing.pack_documents(read_documents(spark, tables_dir), vocabulary_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels per document; phrases that always count are also counted apart."""
    found = license_scan.scan_licenses(read_documents(spark, tables_dir))
    base = F.filter("mentions", lambda mention: mention["priority"] == license_scan.BASE_PRIORITY)

    def labels(mentions):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(mentions, lambda m: m["label"]))), ",")

    starts = F.transform(base, lambda mention: mention["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"),
        labels(F.col("mentions")).alias("labels"),
        F.coalesce(F.array_max(F.transform("mentions", lambda m: m["confidence"])), F.lit(0.0)).alias("score"))


def is_held_out() -> F.Column:
    """A fifth of the documents, by checksum of the identifier, kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by models that never saw the held-out ones."""
    docs = read_documents(spark, tables_dir)
    model = language_id.fit_language_model(docs.where(~is_held_out()), vocabulary_file("piece_bpe_32k.model"))
    return (language_id.identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents sampled for a mix with tempered source, language and topic shares."""
    sample = source_mixing.sample_mix(read_documents(spark, tables_dir))
    return sample.select("doc_id", "source", "lang", F.col("_topic").alias("topic"), F.col("_tokens").alias("tokens"),
                         F.col("_probability").alias("probability"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts, the largest identifier of each staying."""
    found = exact_dedup.find_copies(read_documents(spark, tables_dir), keep="max")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles reach a Jaccard similarity of 0.8."""
    return jaccard_join.near_duplicates(read_documents(spark, tables_dir))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 directions of largest variance, one row per component."""
    levels, width = whitening.vector_levels(spark.read.parquet(table_path(tables_dir, "embeddings")))
    model = whitening.fit_whitening(levels, width, components=16)
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return (whitening.whiten(levels, width, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as eight entries of learned codebooks, with what that loses per vector and per label."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    coded, codebooks = vector_codes.compress_vectors(vectors, keep=["label"])
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda entry: F.lpad(F.lower(F.hex(entry.cast("long"))), 2, "0")), "")
    found = coded.select("vec_id", "label", code.alias("code"),
                         F.aggregate("errors", F.lit(0).cast("long"), lambda total, error: total + error).alias("error"))
    per_label = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (found.join(per_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
