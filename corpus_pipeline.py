"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept:

1. ``language_id`` drops documents without a recognisable language and fills in missing ``lang`` values;
2. ``exact_dedup`` keeps one document of each group of equal texts;
3. ``near_dedup`` keeps one document of each group of similar texts;
4. ``source_mixing`` samples documents towards the target shares of tokens;
5. ``packing`` tokenizes them and fills training sequences.

``run`` applies them to the ``documents`` table of a folder.  Every stage is
written to the shared work folder and read back, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import exact_dedup, jaccard_join, language_id, packing, source_mixing
from loanlens.llm.jobs import read_documents, vocabulary_file
from loanlens.llm.storage import stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in ``lang`` where it is null."""
    model = language_id.fit_language_model(docs, vocabulary_file("piece_bpe_32k.model"))
    others = F.struct(*[f"`{name}`" for name in docs.columns if name != "text"]).alias("others")
    known = (language_id.identify_language(docs.select(others, "text"), model)
             .where(F.col("lang_pred") != language_id.UNDETERMINED))
    columns = {"text": F.col("text"), "lang": F.coalesce("others.lang", "lang_pred")}
    return known.select(*[columns.get(name, F.col(f"others.`{name}`")).alias(name) for name in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of texts equal up to the case of A-Z."""
    return exact_dedup.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar five-word shingles."""
    return jaccard_join.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that source, language and topic meet their shares of tokens."""
    return source_mixing.sample_mix(docs, repeat=False).select(*[f"`{name}`" for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenized documents as pieces of training sequences."""
    return packing.pack_documents(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
