"""Per-stage and end-to-end tests for the corpus pipeline. The injected texts are synthetic."""

from pyspark.sql.functions import concat, lit, unhex

import corpus_pipeline
from secondbite.llm import chunked_bpe, queries
from secondbite.llm.rows import materialize_to_parquet
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def run_pipeline_stages(spark, docs, folder):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_to_parquet(stage(spark, docs, folder), name)
        results.append(docs)
    return results


def test_each_stage_transforms_edge_case_rows(spark, larger_folder):
    injected_rows = [
        (40, f"{generate_text(40, 30)} idiot {generate_text(41, 30)} stupid loser"),
        (
            41,
            f"{generate_text(42, 30)} jo.doe42@mail.example.com {generate_text(43, 30)}",
        ),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows() + injected_rows)
    )
    *intermediate_results, encoded = run_pipeline_stages(spark, docs, larger_folder)
    assert all(result.dtypes == docs.dtypes for result in intermediate_results)

    non_toxic, deduplicated, redacted, sampled = (
        result.collect() for result in intermediate_results
    )
    assert sort_rows(non_toxic) == sort_rows(
        row for row in docs.collect() if row.doc_id != 40
    )
    assert {row.doc_id for row in deduplicated} & {1, 2, 3, 4, 5, 7, 10, 12} == {
        1,
        4,
        7,
    }
    assert [row.doc_id for row in set(redacted) - set(deduplicated)] == [41]
    assert len(redacted) == len(deduplicated) and set() < set(sampled) < set(redacted)
    decoded = chunked_bpe.decode(encoded).select("doc_id", "text").collect()
    assert sort_rows(decoded) == sort_rows(row[:2] for row in sampled)


def test_invalid_utf8_bytes_become_replacement_characters(spark, folder):
    # Append the byte 0xFF to make each text invalid UTF-8.
    docs = create_documents_df(spark, [(n, generate_text(n, 20)) for n in range(30)])
    malformed_docs = docs.withColumn(
        "text", concat("text", unhex(lit("FF")).cast("string"))
    )
    decoded = chunked_bpe.decode(
        run_pipeline_stages(spark, malformed_docs, folder)[-1]
    ).collect()
    assert decoded and all(
        row.text == generate_text(row.doc_id, 20) + "\ufffd" for row in decoded
    )


def test_every_stage_returns_empty_output_for_empty_input(spark, folder):
    assert all(
        result.isEmpty()
        for result in run_pipeline_stages(spark, create_documents_df(spark, []), folder)
    )


def test_end_to_end_run_filters_toxic_and_duplicate_documents(spark, larger_folder):
    result = corpus_pipeline.run(spark, larger_folder)
    rows = result.join(queries.labels(spark, larger_folder), "doc_id", "left").collect()
    assert 300 < len(rows) < 500
    assert len({tuple(row.ids) for row in rows}) == len(rows)
    assert sum(row.toxic == 1 for row in rows) <= 2
