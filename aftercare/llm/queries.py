"""Jobs that run the corpus operators on a directory of Parquet tables. Long results are reported as digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercare.llm.decontamination import find_benchmark_items
from aftercare.llm.language import fit_languages, identify_languages
from aftercare.llm.lm_scoring import score_documents
from aftercare.llm.near_duplicates import cluster_near_duplicates
from aftercare.llm.pieces import encode_pieces
from aftercare.llm.quality import apply_quality_rules
from aftercare.llm.secret_scan import KINDS, KNOWN_PATTERNS, find_secrets
from aftercare.llm.token_files import TokenLayout, read_token_files, write_texts
from aftercare.llm.url_filter import build_rule_index, apply_url_rules
from aftercare.sources.workspace import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LAYOUT = TokenLayout(id_bytes=2, end_id=2)

# URL filter rules, as (host, path, verdict) rows.
URL_RULES = """
VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
       ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
"""

# DuckDB reference query for ``url_verdicts``, which checks every rule against every page.
URL_VERDICTS_SQL = f"""
WITH rules (rule_host, rule_path, verdict) AS ({URL_RULES}),
located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(tokenizer_dir: str | None, name: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, name)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, ``kind:start:end`` spans, and a digest of known-pattern spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    counts = {
        kind: F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in KINDS
    }
    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *[counts[kind] for kind in KNOWN_PATTERNS],
        F.sha2(_format_spans(filter_by_kind(*KNOWN_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets")).alias("spans"),
        counts["random"],
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted to the labels of a 75% training split."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    predictions = identify_languages(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def with_piece_digests(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return each document's SentencePiece ``ids``, token count, and digests of the ids and decoded text."""
    return encode_pieces(
        docs, _tokenizer_file(tokenizers, PIECE_MODEL), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    return with_piece_digests(
        read_table(spark, data_dir, "documents"), tokenizers
    ).drop("ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count, maximum containment, and matched item ids."""
    results = find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return results.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "CAST(size(matches) AS long) AS n_items",
        "coalesce(array_max(matches.containment), 0) AS containment",
        "array_join(CAST(matches.item_id AS array<string>), ',') AS items",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under language models fitted to an 80% training split."""
    scores = score_documents(read_table(spark, data_dir, "documents"), ~_in_fold(1, 5))
    return scores.selectExpr(
        *(
            "doc_id",
            "NOT trained_on AS held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
        ),
        *(
            "unigram_score AS base_score",
            "score",
            "power(10, -score / n_tokens) AS perplexity",
        ),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset, length and CRC."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = output or new_scratch_path(spark, "tokens")
    write_texts(
        docs, _tokenizer_file(tokenizers, WORD_TOKENIZER), output_dir, TOKEN_LAYOUT
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic signals, whether it is too short or repetitive, and whether it passes all rules."""
    signals = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results = apply_quality_rules(
        read_table(spark, data_dir, "documents"), report=signals
    )
    return results.selectExpr(
        "doc_id",
        *signals,
        "n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed",
        "kept",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule, and allow or block verdict."""
    index = build_rule_index(spark.sql(URL_RULES).toDF("host", "path", "verdict"))
    return apply_url_rules(read_table(spark, data_dir, "pages"), index).select(
        "page_id", "host", "path", "rule", "verdict"
    )
