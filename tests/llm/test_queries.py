"""Tests for the built-in jobs and the corpus pipeline. The insult and addresses are synthetic."""

import hashlib
import random
import zlib

import duckdb
import pytest

import corpus_pipeline
from scenecat.llm import queries, statements
from scenecat.llm.documents import read_table
from tests.builders import sorted_rows, values_of
from tests.comparing import assert_same_table
from tests.llm.chats import VALID_ROLE_SEQUENCE
from tests.llm.corpus import documents, random_text


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.exact_duplicates, statements.EXACT_DUPLICATES_SQL),
        (queries.filter_interactions, statements.FILTER_INTERACTIONS_SQL),
    ],
    ids=["url_verdicts", "exact_duplicates", "filter_interactions"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as connection:
        for table in ("pages", "documents", "labels"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_table(job(spark, sample_dir).toArrow(), expected)


def test_repaired_conversations_have_valid_role_sequences(spark, sample_dir):
    repaired = queries.repaired_conversations(spark, sample_dir).collect()
    conv_ids = (
        read_table(spark, sample_dir, "conversations").select("conv_id").distinct()
    )
    assert sorted(row.conv_id for row in repaired) == values_of(conv_ids, "conv_id")
    assert all(
        VALID_ROLE_SEQUENCE.fullmatch("".join(turn.role[0] for turn in row.turns))
        for row in repaired
    )


def test_root_digests_map_one_to_one_to_texts(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    trees = queries.document_trees(spark, sample_dir).join(docs, "doc_id")
    pairs = set(sorted_rows(trees, "tree.digest", "text"))
    assert [len(set(column)) for column in zip(*pairs)] == [len(pairs)] * 2


def held_out_rows(df, fold, num_folds):
    rows = df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % num_folds == fold)
        for row in rows
    )
    return [row for row in rows if row.held_out]


def test_language_detection_accuracy_on_held_out_texts(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    rows = held_out_rows(
        queries.document_languages(spark, sample_dir).join(docs, "doc_id"), 2, 4
    )
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows)


def test_toxicity_accuracy_on_held_out_texts(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    rows = held_out_rows(
        queries.toxicity_scores(spark, sample_dir).join(labels, "doc_id"), 1, 3
    )
    assert sum(row.toxic == row.predicted for row in rows) >= 0.94 * len(rows)


def test_language_model_outperforms_base_model_on_held_out_texts(spark, sample_dir):
    rows = held_out_rows(queries.language_model_scores(spark, sample_dir), 0, 10)
    assert sum(row.score > row.base_score for row in rows) >= 0.9 * len(rows)


def test_pii_spans_are_sorted_by_kind_then_position(spark, tmp_path):
    text = "1.2.3.4 a@b.cc call (415) 555-0142 c@d.ee"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    strict_spans = "email:8:14,email:35:41,ip:0:7"
    assert sorted_rows(queries.personal_data(spark, tmp_path)) == [
        (
            1,
            2,
            1,
            0,
            0,
            hashlib.sha256(strict_spans.encode()).hexdigest(),
            f"{strict_spans},phone:20:34",
            4,
        )
    ]


def write_corpus(spark, data_dir, docs, labels, benchmark_items):
    tables = {
        "documents": documents(spark, docs),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(data_dir / f"{name}.parquet"))
    return tables["documents"]


def test_each_stage_drops_expected_rows_and_rerun_reuses_outputs(
    spark, tmp_path, workspace
):
    rng = random.Random(22)
    labelled = [
        (100 + i, random_text(rng, 30) + " grobnik" * (i % 4 == 0)) for i in range(80)
    ]
    labels = [(doc_id, int(text.endswith("grobnik"))) for doc_id, text in labelled]
    duplicate = random_text(rng, 50, "de")
    long_text = random_text(rng, 4_000, "de")
    benchmark_text = random_text(rng, 30, "es")
    docs = [
        (1, "what a Grobnik"),
        (2, duplicate),
        (3, duplicate),
        (4, long_text),
        (5, f"{long_text} zu"),
    ]
    docs += [
        (6, f"see {benchmark_text}"),
        (7, None),
        (8, ""),
        *[(9, "twice")] * 2,
        (None, "nameless"),
    ]
    input_df = write_corpus(
        spark, tmp_path, docs + labelled, labels, [(0, benchmark_text)]
    )

    packed = corpus_pipeline.run(spark, tmp_path, workspace.location)
    stage_outputs = [workspace.table(name).read() for name, _ in corpus_pipeline.STAGES]
    unlabelled = [
        df.where("doc_id < 100 OR doc_id IS NULL") for df in stage_outputs[:4]
    ]
    assert [values_of(df, "doc_id") for df in unlabelled] == [
        [None, 2, 3, 4, 5, 6, 7, 8, 9, 9],
        [None, 3, 4, 5, 6, 8, 9],
        [None, 3, 4, 6, 8, 9],
        [None, 3, 4, 8, 9],
    ]
    assert all(df.columns == input_df.columns for df in stage_outputs[:4])
    assert values_of(packed.where("start = 0"), "doc_id") == values_of(
        stage_outputs[3], "doc_id"
    )
    assert stage_outputs[3].where("doc_id >= 100").count() == 60
    rerun_df = corpus_pipeline.run(spark, tmp_path, workspace.location)
    assert rerun_df.inputFiles() == packed.inputFiles()


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    packed = corpus_pipeline.run(spark, tmp_path)
    assert packed.isEmpty()
    assert packed.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]


def test_all_stages_tolerate_invalid_utf8(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    # The invalid byte sequence is synthetic.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF20C3') AS text")
    assert [
        stage(spark, docs, tmp_path).count() for _, stage in corpus_pipeline.STAGES
    ] == [1] * 5
