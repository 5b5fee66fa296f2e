"""Test that jobs persist their results and resume after an interruption."""

import pytest

from glucolake.llm import cli
from glucolake.llm.stages import run_stages
from tests.llm.support import make_documents_df, random_text
from tests.support import collect_sorted_tuples


def test_resume_skips_only_up_to_date_stages(spark, tmp_path):
    executed_stages = []

    def run_pipeline(n_documents, resume, failing_stage=None):
        def make_filter_stage(index):
            def run_stage(session, docs_df, data_dir):
                executed_stages.append(index)
                if index == failing_stage:
                    raise KeyboardInterrupt
                return docs_df.filter(f"doc_id != {index}")

            return f"without_{index}", run_stage

        executed_stages.clear()
        stages = [make_filter_stage(index) for index in range(3)]
        docs_df = make_documents_df(spark, ["ba"] * n_documents)
        return collect_sorted_tuples(
            run_stages(stages, docs_df, "", str(tmp_path), resume)["without_2"],
            "doc_id",
        )

    assert run_pipeline(3, resume=True) == [] and executed_stages == [0, 1, 2]
    with pytest.raises(KeyboardInterrupt):
        run_pipeline(5, resume=False, failing_stage=1)
    assert run_pipeline(5, resume=True) == [(3,), (4,)] and executed_stages == [1, 2]
    assert run_pipeline(5, resume=True) == [(3,), (4,)] and executed_stages == []


def test_extract_fails_without_labels_and_trains_on_labelled_pages(
    spark, tmp_path, capsys
):
    html_template = '<div><a href="/">ba</a></div><div><p>{}</p></div>'
    pages = [
        (
            n,
            f"https://example.com/{n}",
            html_template.format(random_text(30, n)),
            random_text(30, n),
        )
        for n in range(8)
    ]
    pages = spark.createDataFrame(
        pages, "page_id bigint, url string, html string, main_text string"
    )
    pages.drop("main_text").write.parquet(str(tmp_path / "pages.parquet"))
    argv = ["extract", "--tables", str(tmp_path), "--out", str(tmp_path / "out")]
    assert cli.main(argv) == 1 and "labelled_pages" in capsys.readouterr().err

    pages.filter("page_id < 4").write.parquet(str(tmp_path / "labelled_pages.parquet"))
    assert cli.main(argv) == 0
    output_df = spark.read.parquet(capsys.readouterr().out.split()[-1])
    assert collect_sorted_tuples(output_df, "page_id", "text") == collect_sorted_tuples(
        pages, "page_id", "main_text"
    )
