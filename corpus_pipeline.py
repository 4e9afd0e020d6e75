"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
but the last preserve their input columns, regardless of column names. The first stage drops null and
empty texts, and the second drops duplicate rows. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercare.llm.decontamination import find_benchmark_items
from aftercare.llm.near_duplicates import drop_near_duplicates
from aftercare.llm.quality import apply_quality_rules
from aftercare.llm.queries import read_table, with_piece_digests
from aftercare.llm.secret_scan import redact_secrets
from aftercare.sources.workspace import materialize


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct alongside ``text`` so that operators cannot overwrite them."""
    return docs.select(F.struct("*").alias("row"), "text")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass every quality rule."""
    return apply_quality_rules(_wrap_rows(docs)).filter("kept").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    annotated_df = find_benchmark_items(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return annotated_df.filter("size(matches) = 0").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, keeping all rows. Recompute ``n_chars``, if present, for redacted texts."""
    redacted_row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.isnull("redacted"), F.col("row")).otherwise(redacted_row)
    return redact_secrets(_wrap_rows(docs)).select(row.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs, with digests of the IDs and the decoded text."""
    return with_piece_digests(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("minhash_near_dedup", drop_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", mask_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
