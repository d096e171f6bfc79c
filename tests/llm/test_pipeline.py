from __future__ import annotations

import os
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from afluente.llm.corpus import materialize
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.samples import (
    Doc,
    create_docs_df,
    build_edge_case_corpus,
    preserves_clashing_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    df = input_df = create_docs_df(spark, build_edge_case_corpus(), "n_chars", "kept")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, ""), name)
        rows = df.collect()
        assert df.columns == input_df.columns and preserves_clashing_columns(df, rows)
        assert all(
            row.n_chars == len(row.text) and row.kept == "theirs" for row in rows
        )
        stage_outputs.append([Doc(row.doc_id, row.text, row.source) for row in rows])
    cleaned, exact_deduped, near_deduped, mixed = stage_outputs

    quality_results = brute.quality(build_edge_case_corpus())
    assert_same_rows(
        cleaned,
        [
            doc._replace(text=quality_results[doc][2])
            for doc in build_edge_case_corpus()
            if quality_results[doc][1]
        ],
    )
    assert sorted(doc.text for doc in exact_deduped) == sorted(
        {doc.text for doc in cleaned}
    ) and set(exact_deduped) < set(cleaned)
    clusters = brute.cluster_by_hamming_distance(
        {brute.fingerprint(doc.text) for doc in exact_deduped}, 3
    )
    assert len(near_deduped) == len(clusters) and set(near_deduped) < set(exact_deduped)
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2

    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    encoded = (
        corpus_pipeline.STAGES[-1][1](spark, df, "")
        .select("doc_id", "token_ids")
        .collect()
    )
    assert_same_rows(
        encoded,
        [
            (
                doc.doc_id,
                reference_tokenizer.encode(doc.text, add_special_tokens=False).ids,
            )
            for doc in mixed
        ],
    )


def test_returns_empty_result_when_all_documents_are_filtered_out(spark, tmp_path):
    create_docs_df(spark, [Doc(None, None, None), Doc(1, "too short")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and {"doc_id", "token_ids", "n_tokens"} <= set(
        result_df.columns
    )
