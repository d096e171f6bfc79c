"""Predefined corpus jobs over ``<data_dir>/documents.parquet``, each a function of ``(spark, data_dir)``.

Each job applies one operator to the whole table and returns one row per document, with digests in place of
long texts. Tokenizer files are loaded from the ``TOKENIZER_DIR`` directory. Where a job can be expressed in
plain SQL, ``sql/`` contains the equivalent DuckDB query for independent validation.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afluente.llm import bpe
from afluente.llm.corpus import read_documents, text_or_empty
from afluente.llm.digest_index import DigestIndex
from afluente.llm.line_chunks import remove_repeated_chunks
from afluente.llm.mixing import MixPlan, cyclic_weights, mix_sources
from afluente.llm.quality_rules import apply_quality_rules
from afluente.llm.secret_ledger import BASE_RULES, SecretLedger
from afluente.llm.simhash import find_near_duplicates
from afluente.llm.suffix_dedup import remove_repeated_strings
from afluente.llm.token_counts import UnigramModel, count_tokens
from afluente.llm.unit_dedup import remove_repeated_units
from afluente.session import work_folder

BPE_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, its per-source boilerplate lines, and whether it passes the rules."""
    evaluated = apply_quality_rules(read_documents(spark, data_dir))
    statistic_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *statistic_columns,
        "base_failed",
        "kept",
        "depleted",
        "n_removed_words",
        "removed_lines",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans removed from each document as duplicates of an earlier passage.

    Any 50 consecutive words that occur earlier are removed, even within a line. Duplicate lines are removed if they
    total 100 characters or the whole text; an isolated short line, such as a heading or footer, is not a copied passage.
    """
    cleaned = remove_repeated_units(
        read_documents(spark, data_dir), unit="line", min_chars=100, window_words=50
    )
    n_chars = F.length(text_or_empty()).cast("long")
    return cleaned.select(
        "doc_id",
        n_chars.alias("n_chars"),
        (n_chars - F.length("clean_text")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        "removed_spans",
        F.sha2("clean_text", 256).alias("kept_sha256"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many bytes are removed from each document by deduplicating 100-byte substrings."""
    cleaned = remove_repeated_strings(read_documents(spark, data_dir), length=100)
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_documents(spark, data_dir), resolve_tokenizer_path(BPE_FILE)
    )
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count under a unigram model of a public 32,000-piece vocabulary."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        UnigramModel.from_sentencepiece(resolve_tokenizer_path(PIECE_FILE)),
    )
    return counts.select("doc_id", "n_pretokens", "n_tokens", "log_probability")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as ``kind:start:end``, with counts and a digest for the base rules."""
    scan_result = SecretLedger(spark, work_folder(spark, "secret_ledger")).scan(
        read_documents(spark, data_dir)
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    return scan_result.findings.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its cluster, linking at Hamming distance up to 3."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    ).groups()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``standard_mix`` samples from each document, with its source's target."""
    return standard_mix(read_documents(spark, data_dir)).summary()


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks of lines removed from each document as duplicates of earlier ones."""
    cleaned = remove_repeated_chunks(read_documents(spark, data_dir))
    n_lines = F.aggregate(
        "removed_chunks", F.lit(0).cast("long"), lambda acc, chunk: acc + chunk.n_lines
    )
    return cleaned.select(
        "doc_id",
        F.length(text_or_empty()).cast("long").alias("n_chars"),
        (F.length(text_or_empty()) - F.length("clean_text"))
        .cast("long")
        .alias("n_removed_chars"),
        n_lines.alias("n_removed_lines"),
        "removed_chunks",
        F.sha2("clean_text", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents into a new digest index and report, for each, which of its exact duplicates is kept."""
    index = DigestIndex(spark, work_folder(spark, "digest_index"))
    return index.deduplicate(read_documents(spark, data_dir)).verdicts()


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus in at most two epochs, with source weights cycling through 3, 1 and 2."""
    return mix_sources(docs, cyclic_weights([3, 1, 2]), budget_share=1.5, max_epochs=2)


def resolve_tokenizer_path(name: str) -> str:
    """Return the URI of ``name`` in ``TOKENIZER_DIR``, which is a URI or a directory on the submitting machine."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    return (
        f"{tokenizer_dir}/{name}"
        if "://" in tokenizer_dir
        else f"file:{os.path.abspath(tokenizer_dir)}/{name}"
    )


def read_validation_sql(name: str) -> str:
    """Return the contents of ``sql/<name>.sql``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
