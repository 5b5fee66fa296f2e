"""Tests for toxicity classification on held-out labels and for toxic span detection."""

import pytest

from glucolake.llm import queries, toxicity
from glucolake.llm.model_files import load_model, save_model
from tests.llm.support import (
    make_documents_df,
    random_text,
    rows,
    with_conflicting_columns,
)

# The insults are made up for the test.
INSULTS = ["grumpkin", "snorkwit", "blörfhead"]


def assess_texts(spark, model, texts):
    predictions_df = (
        make_documents_df(spark, texts)
        .select("doc_id", toxicity.predict_toxicity(model).alias("found"))
        .orderBy("doc_id")
    )
    return [row["found"] for row in rows(predictions_df)]


@pytest.fixture(scope="module")
def model(spark):
    def make_text(n):
        return (
            f"{random_text(20, n)} {INSULTS[n % 3]} {random_text(n % 4, -n)} {INSULTS[n % 2]}"
            if n % 5 == 0
            else random_text(40, n)
        )

    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [(None, 1), (1, None), (2, 1)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*map(make_text, range(299)), None])
    )
    return toxicity.fit_toxicity_model(
        docs_df,
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        max_documents=250,
    )


def test_predicts_held_out_labels(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).join(
        queries.read(spark, large_dir, "labels"), "doc_id"
    )
    positive_rates = (
        scored_df.where("held_out")
        .select("toxic", "predicted")
        .toPandas()
        .groupby("toxic")["predicted"]
        .mean()
    )
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.01


def test_spans_use_code_point_offsets_into_original_text(spark, model):
    text = "İ😀 ba de «GRUMPKIN, Blörfhead!» fi\ngo snorkwit"
    [prediction] = assess_texts(spark, model, [text])
    assert [text[span["start"] : span["end"]] for span in prediction["spans"]] == [
        "GRUMPKIN, Blörfhead",
        "snorkwit",
    ]
    assert prediction["score"] > 0.9 and prediction["toxic_words"] == pytest.approx(
        3, abs=0.3
    )


def test_toxicity_detection_is_robust_to_document_length(spark, model):
    long_text = random_text(300_000, 1)
    texts = [None, "", "!?", long_text, f"{long_text} grumpkin ba snorkwit"]
    *clean_predictions, toxic_prediction = assess_texts(spark, model, texts)
    assert (
        len({prediction["score"] for prediction in clean_predictions}) == 1
        and clean_predictions[0]["score"] < 0.05
    )
    assert not any(prediction["spans"] for prediction in clean_predictions)
    assert (
        toxic_prediction["score"] > 0.9
        and toxic_prediction["spans"][0]["start"] == len(long_text) + 1
    )


def test_filter_preserves_nulls_duplicates_and_columns(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(None, None), (1, "ba"), (1, "ba"), (1, "grumpkin snorkwit")]
        )
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and [
        row["text"] for row in rows(filtered_df)
    ] == [None, "ba", "ba"]


def test_reloaded_model_gives_same_predictions(spark, model, tmp_path):
    save_model(spark, model, str(tmp_path))
    loaded_model = load_model(spark, toxicity.ToxicityModel, str(tmp_path))
    texts = ["ba grumpkin", "de"]
    assert assess_texts(spark, loaded_model, texts) == assess_texts(spark, model, texts)


def test_tagger_learns_toxic_phrases_of_benign_words_from_annotated_spans(spark):
    annotated = [
        (f"wet sock {random_text(9, n)} wet {random_text(3, -n)} sock", [(0, 8)])
        for n in range(40)
    ]
    annotated += [
        (f"ba wet sock {random_text(5, n)}", [(3, 11)]) for n in range(40)
    ] + [("wet ba", None), (None, [])]
    train_df = spark.createDataFrame(
        annotated, "text string, spans array<struct<start: bigint, end: bigint>>"
    )
    model = toxicity.ToxicityModel(toxicity.fit_tagger(train_df))
    adjacent, separated = assess_texts(
        spark, model, ["de fi wet sock go", "de wet fi sock go"]
    )
    assert adjacent["spans"] == [{"start": 6, "end": 14}] and separated["spans"] == []


def test_spans_from_labels_tags_infrequent_insult_but_not_rare_words_in_near_duplicates(
    spark,
):
    # The insults and the harmless rare word are made up for the test.
    toxic_texts = [
        f"{random_text(20, n)} {' ba '.join(INSULTS[: 2 + (n < 10)])} {random_text(9, 100 + n)}"
        for n in range(40)
    ]
    near_duplicates = [
        f"{random_text(40, 200)} quillwort ba grumpkin ba snorkwit {random_text(40, 201)} v{n // 2}"
        for n in range(20)
    ]
    clean_texts = [random_text(300, 300 + n) for n in range(500)]
    labelled = [(text, 1) for text in toxic_texts + near_duplicates] + [
        (text, 0) for text in clean_texts
    ]
    annotated = rows(
        toxicity.spans_from_labels(
            spark.createDataFrame(labelled, "text string, label int")
        )
    )
    assert {
        row["text"][span["start"] : span["end"]]
        for row in annotated
        for span in row["spans"] or []
    } == set(INSULTS)


def test_model_fit_on_empty_data_predicts_non_toxic(spark):
    model = toxicity.fit_toxicity_model(
        make_documents_df(spark, []),
        spark.createDataFrame([], "doc_id bigint, toxic int"),
    )
    assert assess_texts(spark, model, ["grumpkin snorkwit"])[0]["score"] < 0.05
    assert assess_texts(spark, model, []) == []
