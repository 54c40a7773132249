"""Queries that apply the corpus operators to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
    when,
)

from hemline.llm.fingerprints import add_signatures, build_lexicon
from hemline.llm.language import fit_language_model, identify_languages
from hemline.llm.licences import scan_licences
from hemline.llm.main_text import extract_main_text
from hemline.llm.mixing import assign_cyclic_weights, mix_sources
from hemline.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from hemline.llm.packing import pack_documents
from hemline.llm.pii import detect_pii, fit_pii_model
from hemline.llm.pii_examples import generate_synthetic_examples
from hemline.llm.quality import fit_quality_model, grade_documents
from hemline.llm.search import nearest_neighbours, quantize
from hemline.llm.tokenizing import resolve_tokenizer_path
from hemline.sources.tables import table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

JUNK, TOXIC, CLEAN = range(3)
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels as ordinal grades (junk < high quality but toxic < clean), or null if unknown."""
    is_high_quality = col("quality") == 1
    grade = (
        when(~is_high_quality, JUNK)
        .when(is_high_quality & (col("toxic") == 1), TOXIC)
        .when(is_high_quality & (col("toxic") == 0), CLEAN)
    )
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    graded_df = grade_documents(
        docs, fit_quality_model(docs, read_ratings(spark, data_dir)), CLEAN
    )
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "kept")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match signatures using a lexicon built from the full table."""
    docs = read_table(spark, data_dir, "documents")
    return add_signatures(docs, build_lexicon(docs)).select("doc_id", "signatures")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count used from each document in a mix with cyclic source weights 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    is_holdout = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_holdout)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.where("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by integer inner product, excluding itself."""
    vector = quantize(col("embedding"), 256).alias("vector")
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return nearest_neighbours(vectors_df.where("vec_id % 50 = 0"), vectors_df, k=5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate cluster at 85% similarity on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_classes(
        docs, SimilarityConfig(shingle_words=3, min_percent=85)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict rule matches."""
    docs = read_table(spark, data_dir, "documents")
    detected_df = detect_pii(docs, fit_pii_model(generate_synthetic_examples(spark)))
    strict_spans = F.filter("spans", lambda span: span["certain"])

    def count_strict_spans(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return detected_df.select(
        "doc_id",
        *(
            count_strict_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(_format_spans(strict_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licence, if any, and the spans of all licence statements."""
    scanned_df = scan_licences(read_table(spark, data_dir, "documents"))
    statements = _format_spans(col("matches"), "licence").alias("statements")
    return scanned_df.select("doc_id", "licence", "similarity", statements)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    pieces_df = pack_documents(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    )
    crc = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    formatted = transform(
        spans,
        lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return array_join(formatted, ",")
