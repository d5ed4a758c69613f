from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import language_id
from martwright.llm.language_id import (
    identify_languages,
    count_ngrams,
    train_language_model,
)
from martwright.llm.queries import language_predictions
from tests.llm.support import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal

# Both languages are synthetic.
SYLLABLES = {
    "latin": "th er on an re he in ed nd ha",
    "cyrillic": "ст но ен то на ов ни ра",
}


def sum_ngram_counts(texts):
    totals = Counter()
    for rows, buckets, counts in count_ngrams(pa.array(texts), 3, 20):
        totals.update(dict(zip(zip(rows, buckets), counts)))
    return totals


def test_held_out_accuracy(spark, sample):
    ground_truth_df = spark.read.parquet(f"{sample}/documents.parquet")
    predictions = (
        language_predictions(spark, sample).join(ground_truth_df, "doc_id").toPandas()
    )
    assert (
        len(predictions) == ground_truth_df.count()
        and predictions.score.between(0, 1).all()
    )
    assert 0.25 < predictions.held_out.mean() < 0.42
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.97


def test_ngram_counts_match_reference_for_any_slice_size(monkeypatch):
    texts = ["Abab, 12 ÉÉ!", "", "ab"]
    normalized = [" abab éé ", " ", " ab "]
    expected = Counter(
        (row, text[i : i + n])
        for row, text in enumerate(normalized)
        for n in (1, 2, 3)
        for i in range(len(text) - n + 1)
    )
    unsliced_counts = sum_ngram_counts(texts)
    assert sorted((row, n) for (row, _), n in unsliced_counts.items()) == sorted(
        (row, n) for (row, _), n in expected.items()
    )
    monkeypatch.setattr(language_id, "_SLICE_BYTES", 4)
    assert sum_ngram_counts(texts) == unsliced_counts


def test_edge_case_rows(spark):
    training_rows = [
        (n, generate_text(n, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(5)
    ]
    training_rows += [(9, None, "latin"), (None, "zzz", None)]
    model = train_language_model(
        add_conflicting_columns(documents(spark, training_rows, "lang string"))
    )
    assert model.languages == ["cyrillic", "latin"]
    assert np.exp(model.log_probabilities).sum(axis=1) == pytest.approx(1, rel=1e-4)
    rows = [*EDGE_CASE_ROWS, (20, "12 + 3 😀 ²"), (21, "СТОНА")]
    predictions = identify_languages(
        add_conflicting_columns(documents(spark, rows)), model
    ).collect()
    by_id = {row.doc_id: row[1:] for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        doc_id for doc_id, prediction in by_id.items() if prediction == ("und", 0)
    } == {1, 2, 3, 20}
    assert (by_id[6][0], by_id[None][0], by_id[21][0]) == ("latin", "latin", "cyrillic")


def test_ties_are_broken_alphabetically(spark):
    model = train_language_model(
        documents(spark, [(1, "same", "b"), (2, "same", "a")], "lang string")
    )
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "same")]), model), [(1, "a", 0.5)]
    )


def test_model_size_is_bounded_with_many_languages(spark):
    model = train_language_model(
        documents(spark, [(n, "text", f"l{n}") for n in range(300)], "lang string")
    )
    assert len(model.languages) == 300 and model.log_probabilities.size <= 2**23


def test_empty_training_set_and_empty_input(spark):
    model = train_language_model(documents(spark, [], "lang string"))
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "text")]), model), [(1, "und", 0.0)]
    )
    assert identify_languages(documents(spark, []), model).isEmpty()
