from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)
from tickframe.llm.quality_classifier import CoTraining
from tickframe.llm.queries import quality_scores, read_table

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def share(condition):
    return F.avg(F.expr(condition).cast("int"))


def test_predicts_held_out_labels(spark, data_sets):
    docs, labels = (
        read_table(spark, str(data_sets / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scored = CoTraining().fit(docs, labels.filter("doc_id % 3 > 0")).score(docs)
    assert "Exchange" not in get_query_plan(scored)
    holdout = scored.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    accuracy_exprs = share("(quality_score >= 0.5) = (quality = 1)"), share(
        "kept = (quality > toxic)"
    )
    quality_accuracy, kept_accuracy = holdout.agg(*accuracy_exprs).first()
    assert quality_accuracy > 0.99 and kept_accuracy > 0.98


def test_content_view_learns_unlabelled_spam_from_page_view_pseudo_labels(spark, rng):
    def generate_spam(separator):
        return generate_prose(rng, 60).replace(" ", separator)

    rows = [
        (doc_id, generate_prose(rng, 60), "en", "press", None) for doc_id in range(300)
    ]
    rows += [
        (doc_id, generate_spam("# "), "en", "farm", None) for doc_id in range(300, 500)
    ]
    rows += [
        (doc_id, generate_prose(rng, 60).upper(), "en", "farm", None)
        for doc_id in range(500, 700)
    ]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 300), 0) for doc_id in range(100, 500)], LABELS_SCHEMA
    )

    def get_uppercase_reject_rate(model):
        return (
            model.score(docs.filter("doc_id >= 500"))
            .agg(share("content_score < 0.5"))
            .first()[0]
        )

    baseline, co_trained = (
        CoTraining(rounds=rounds).fit(docs, labels) for rounds in (0, 2)
    )
    assert (
        get_uppercase_reject_rate(baseline) < 0.5
        and get_uppercase_reject_rate(co_trained) > 0.95
    )
    assert all(
        count > 0
        for round_counts in co_trained.pseudo_labels
        for count in round_counts.values()
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark, rng):
    rows = [(doc_id, generate_prose(rng, 50), "en", "a", 300) for doc_id in range(60)]
    rows += [
        (doc_id, "$$$ ".join(generate_words(rng, 50)), "en", "a", 400)
        for doc_id in range(60, 120)
    ]
    rows += [
        (None, text, None, None, rng.choice([None, -1]))
        for text in [*EDGE_CASE_TEXTS, generate_prose(rng, 200_000)]
    ] + rows[:3]
    labels = [(doc_id, int(doc_id < 60), None) for doc_id in range(120)]
    labels += [(60, 1, 0), (1, None, None), (None, 0, 1), (999, 0, 1)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "quality", "views", "kept", "page"
    )
    scored = (
        CoTraining(rounds=1)
        .fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
        .score(docs)
        .collect()
    )
    assert len(scored) == len(rows) and all(
        0 <= row.quality_score <= 1 and row.page == "mine" for row in scored
    )
    assert all(
        row.kept == (row.doc_id < 60) for row in scored if row.doc_id is not None
    )


def test_no_labels_keeps_all_documents_and_empty_input_returns_no_rows(spark):
    empty_docs = spark.createDataFrame([], DOCS_SCHEMA)
    model = CoTraining(rounds=1).fit(
        empty_docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert model.score(empty_docs).collect() == []
    scored = model.score(
        spark.createDataFrame([(1, "some text", "en", "a", 9)], DOCS_SCHEMA)
    )
    assert_rows_equal(scored.select("quality_score", "kept"), [(0.5, True)])


def test_query_scores_every_document(spark, sample):
    assert (
        quality_scores(spark, sample).dropna().count()
        == read_table(spark, sample, "documents").count()
    )
