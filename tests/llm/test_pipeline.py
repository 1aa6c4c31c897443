"""End-to-end tests for the corpus pipeline and CLI."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tenura.llm import queries
from tenura.llm.__main__ import main
from tenura.sources.literals import create_dataframe
from tests.llm.corpus import documents, edge_case_rows, generate_text

CLEAN_DOCS = [(100 + n, generate_text(100 + n, 60 + n), "ab"[n % 2]) for n in range(40)]
DUPLICATE_DOCS = [
    (300 + n, text.replace(" ", "\t"), source)
    for n, (_, text, source) in enumerate(CLEAN_DOCS[:9])
]
SPAM_DOCS = [(200 + n, f"$$$ WIN {n}!! " * (20 + n), "a") for n in range(40)]


def write_corpus(spark, folder, rows):
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _, _ in CLEAN_DOCS + SPAM_DOCS]
    create_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    corpus_df = documents(spark, rows, "doc_id long, text string, source string")
    corpus_df.write.parquet(f"{folder}/documents.parquet")
    return queries.read_table(spark, folder, "documents")


def test_each_stage_transforms_previous_stage_output(spark, store, tmp_path):
    df = write_corpus(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS,
            *DUPLICATE_DOCS,
            *SPAM_DOCS,
            *((*row, None) for row in edge_case_rows()),
        ],
    )
    input_dtypes, stage_id_counts = df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = store.table(name).replace(stage(spark, df, str(tmp_path)))
        stage_id_counts.append(
            Counter(
                row.doc_id
                for row in df.filter("doc_id >= 100").select("doc_id").collect()
            )
        )

    filtered, deduplicated, mixed, encoded = stage_id_counts
    assert filtered == Counter(doc_id for doc_id, _, _ in CLEAN_DOCS + DUPLICATE_DOCS)
    assert deduplicated == Counter(doc_id for doc_id, _, _ in CLEAN_DOCS)
    assert mixed == encoded != deduplicated and mixed.keys() <= deduplicated.keys()
    tokenizer = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    for row in df.filter("doc_id >= 100").collect():
        assert row.ids == tokenizer.encode(CLEAN_DOCS[row.doc_id - 100][1])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("document_shards", "doc_id size text_crc32 law shard slot grown_shard"),
        ("simhash_groups", "doc_id fingerprint component_id"),
        ("source_mix", "doc_id size source_size target taken copies"),
        ("token_file_round_trip", "doc_id start n_tokens ids_crc32"),
    ],
)
def test_cli_writes_one_row_per_document(spark, tiny_folder, tmp_path, job, columns):
    main([job, "--input", tiny_folder, "--output", str(tmp_path / job)])
    output_df = spark.read.parquet(str(tmp_path / job))
    assert output_df.columns == columns.split()
    assert (
        output_df.count() == queries.read_table(spark, tiny_folder, "documents").count()
    )
