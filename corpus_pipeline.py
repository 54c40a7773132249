"""Five-stage pipeline that converts a documents table into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last return the ``documents`` schema.

    spark-submit corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from hemline.llm.mixing import assign_cyclic_weights, mix_sources
from hemline.llm.near_duplicates import drop_near_duplicates
from hemline.llm.packing import pack_documents
from hemline.llm.pii import fit_pii_model, redact_pii
from hemline.llm.pii_examples import generate_synthetic_examples
from hemline.llm.quality import fit_quality_model, grade_documents
from hemline.llm.queries import (
    CLEAN,
    SOURCE_WEIGHTS,
    TOKENIZER,
    read_ratings,
    read_table,
)
from hemline.llm.tokenizing import resolve_tokenizer_path
from hemline.runtime import stage, start_session
from hemline.sources.sinks import create_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality and toxic documents using a model fit on the ratings in ``sf_dir``."""
    model = fit_quality_model(docs, read_ratings(spark, sf_dir))
    return (
        grade_documents(docs.select(COLUMNS), model, CLEAN)
        .where("kept")
        .select(COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs.select(COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholders such as ``<EMAIL>``."""
    model = fit_pii_model(generate_synthetic_examples(spark))
    return _recompute_n_chars(redact_pii(docs.select(COLUMNS), model))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count."""
    docs = docs.select(COLUMNS)
    return _recompute_n_chars(
        mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).texts(docs)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences. Returns one row per chunk, with its token IDs."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality", keep_clean),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    create_table(run(start_session("corpus pipeline"), sys.argv[1]), sys.argv[2])
