"""Tests for the predefined corpus queries and the pipeline on the sample tables."""

import re
from zlib import crc32

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, collect_sorted_rows
from visitmill.llm import queries, queries_sql


def table(data_dir: str, name: str = "documents") -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def find_contaminated_ids(data_dir: str) -> set[int]:
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    docs_pdf = table(data_dir)
    benchmark_items = table(data_dir, "benchmark").text.map(normalize)
    return {
        doc_id
        for doc_id, text in zip(docs_pdf.doc_id, docs_pdf.text.map(normalize))
        if any(item in text for item in benchmark_items)
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.exact_dedup, queries_sql.EXACT_DEDUP, id="exact_dedup"),
        pytest.param(queries.url_verdicts, queries_sql.URL_VERDICTS, id="url_verdicts"),
        pytest.param(
            queries.license_scan, queries_sql.LICENSE_NAMES, id="license_scan"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert_same_rows(
            collect_sorted_rows(query(spark, sample_dir).select(*expected.columns)),
            expected.fetchall(),
        )


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    result_pdf = (
        queries.language_id(spark, sample_dir).toPandas().merge(table(sample_dir))
    )
    assert result_pdf.held_out.tolist() == [
        crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() >= 0.98
    assert result_pdf.score.between(0, 1).all()


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_dir
):
    result_pdf = queries.toxicity_scores(spark, sample_dir).toPandas()
    assert result_pdf.held_out.tolist() == [
        crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result_pdf.doc_id
    ]
    eval_pdf = result_pdf[result_pdf.held_out].merge(table(sample_dir, "labels"))
    assert (
        eval_pdf.predicted[eval_pdf.toxic == 1].mean() >= 0.7
        and eval_pdf.predicted[eval_pdf.toxic == 0].mean() <= 0.03
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample_dir):
    contaminated_pdf = (
        queries.benchmark_leaks(spark, sample_dir).where("contaminated").toPandas()
    )
    assert set(contaminated_pdf.doc_id) == find_contaminated_ids(sample_dir) != set()


@pytest.mark.parametrize("query", [queries.source_mix, queries.line_dedup])
def test_mixing_and_line_dedup_use_only_built_in_functions(
    spark, sample_dir, monkeypatch, capsys, query
):
    dataframe_cls = type(spark.range(0))
    real_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or real_write(df))
    )
    query(spark, sample_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 3 and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plans
    )


def test_pipeline_produces_clean_mixed_corpus(spark, sample_dir):
    docs_pdf = table(sample_dir)
    labels_pdf = table(sample_dir, "labels")
    mix_pdf = corpus_pipeline.run(spark, sample_dir).toPandas()
    retained_pdf = mix_pdf[mix_pdf.epoch == 1].drop(columns="epoch")
    assert (
        len(retained_pdf.merge(docs_pdf))
        == len(retained_pdf)
        == mix_pdf.doc_id.nunique()
        > 0.6 * len(docs_pdf)
    )
    assert retained_pdf.text.map(lambda text: " ".join(text.split())).is_unique
    assert not set(retained_pdf.doc_id) & find_contaminated_ids(sample_dir)
    assert retained_pdf.merge(labels_pdf).quality.mean() >= 0.99
    assert 1.4 < len(mix_pdf) / len(retained_pdf) <= 2
