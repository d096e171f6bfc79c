"""Build a tokenized training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the columns of ``documents``. In every stage, texts are never truncated, empty input produces empty
output, and extra columns of any name pass through unless an output column replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afluente.llm import bpe
from afluente.llm.corpus import read_documents, materialize
from afluente.llm.digest_index import DigestIndex
from afluente.llm.quality_rules import kept_documents
from afluente.llm.queries import BPE_FILE, standard_mix, resolve_tokenizer_path
from afluente.llm.simhash import find_near_duplicates
from afluente.session import work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate, and drop documents that are short, repetitive or have too little text left.

    Null and empty texts are dropped, and null sources count as one source. Ids do not affect filtering.
    Duplicate texts and rows count once towards boilerplate and are kept or dropped together.
    ``n_chars`` is recomputed.
    """
    return kept_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id.

    Null text is treated as empty, and null ids rank last. Only one of any tied or duplicate rows is kept.
    """
    return (
        DigestIndex(spark, work_folder(spark, "digest_index"))
        .deduplicate(docs)
        .kept_documents()
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash distance and keep the document with the smallest id in each cluster.

    Null texts and texts with no words form one cluster, and null ids rank last. Ties on id are broken by
    a hash of the text, and only one of any duplicate rows is kept.
    """
    return find_near_duplicates(docs, shingle_words=3, max_distance=3).kept_documents()


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears in zero, one or two output rows.

    Null texts and texts with no words are never sampled. Null sources count as one source, ordered last. Rows
    with the same id, source and text are one document. Ties in sampling order are broken by ascending id, nulls last.
    """
    return standard_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, the token count, and a SHA-256 digest of the decoded text.

    Null and empty texts produce no tokens. Rows are processed independently, so null and duplicate
    document ids are preserved.
    """
    tokenized = bpe.round_trip(docs, resolve_tokenizer_path(BPE_FILE))
    derived_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded_text", 256),
    }
    return tokenized.withColumns(derived_cols).drop("text", "decoded_text")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``<sf_dir>/documents.parquet``, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
