import numpy as np
import pyarrow as pa
import pytest

from martwright.frames import create_literal_df
from martwright.llm.quality import (
    drop_low_quality,
    score_quality,
    compute_term_frequencies,
    train_quality_model,
)
from martwright.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    get_executed_plan,
    generate_text,
)
from tests.support import assert_rows_equal


def generate_corrupted_text(seed: int) -> str:
    """Generate synthetic, deliberately corrupted text to use as a low-quality example."""
    return " ".join(f"{word}$$$" for word in generate_text(seed, 80).upper().split())


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [
            *(
                (n, generate_text(n, 30 * n) if n % 2 else generate_corrupted_text(n))
                for n in range(60)
            ),
            (None, "no id"),
        ],
    )
    label_rows = [
        *((n, n % 2) for n in range(60)),
        (1, None),
        (3, 7),
        (None, 1),
        (999, 0),
    ]
    return train_quality_model(
        add_conflicting_columns(docs), labels(spark, label_rows), max_examples=40
    )


def test_held_out_accuracy(spark, sample):
    scores = quality_scores(spark, sample).toPandas()
    assert len(scores) == 1000 and scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= 0.5)).all()
    held_out = scores[scores.held_out].merge(
        spark.read.parquet(f"{sample}/labels.parquet").toPandas()
    )
    assert held_out.predicted[held_out.quality == 1].mean() >= 0.97
    assert held_out.predicted[held_out.quality == 0].mean() <= 0.1


def test_scores_match_brute_force_knn(model):
    assert len(model.labels) == 40
    texts = pa.array(
        [f"{generate_text(n, n)} {generate_corrupted_text(n)}" for n in range(300)]
    )
    cosines = model.embed(compute_term_frequencies(texts)) @ model.examples.T
    nearest = np.argsort(cosines, axis=1)[:, -model.neighbours :]
    weights = np.take_along_axis(cosines, nearest, 1) ** model.sharpness
    assert model.score(texts) == pytest.approx(
        (weights * model.labels[nearest]).sum(1) / weights.sum(1)
    )


def test_term_frequencies_are_independent_of_batching():
    texts = ["", "ab", "cd ab cd ab", " ", "É!", "ab\n", ""]
    unbatched = np.vstack(
        [compute_term_frequencies(pa.array([text])) for text in texts]
    )
    assert np.array_equal(compute_term_frequencies(pa.array(texts)), unbatched)


def test_edge_case_rows(spark, model):
    docs = add_conflicting_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (20, generate_corrupted_text(99)),
                (21, generate_text(99, 200)),
                (None, generate_corrupted_text(98)),
            ],
        )
    )
    scores = score_quality(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    assert dict(scores)[1] == dict(scores)[2] and dict(scores)[20] < 0.5 <= min(
        dict(scores)[6], dict(scores)[21]
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, score in scores if score >= 0.5],
    )


def test_rows_are_filtered_independently_in_a_single_pass(spark, model):
    high_quality_rows = [
        (7, generate_text(97, 200)),
        (7, generate_text(97, 200)),
        (None, generate_text(95, 200)),
    ]
    filtered_df = drop_low_quality(
        documents(
            spark,
            [
                (7, generate_corrupted_text(97)),
                *high_quality_rows,
                (None, generate_corrupted_text(95)),
            ],
        ),
        model,
    )
    assert (
        "Exchange" not in get_executed_plan(filtered_df)
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert_rows_equal(filtered_df, high_quality_rows)


def test_filter_mask_stays_aligned_with_rows_across_slices(spark, model):
    rows = [
        (n, generate_text(n, 1500) if n % 3 else generate_corrupted_text(n))
        for n in range(600)
    ]
    assert_rows_equal(
        drop_low_quality(documents(spark, rows), model).select("doc_id"),
        [(n,) for n in range(600) if n % 3],
    )


def test_knn_vote_includes_all_tied_neighbours(spark):
    docs = documents(spark, [(n, "the very same text") for n in range(4)])
    tied_model = train_quality_model(
        docs, labels(spark, [(0, 0), (1, 1), (2, 1), (3, 1)]), neighbours=1
    )
    assert_rows_equal(score_quality(docs, tied_model), [(n, 0.75) for n in range(4)])


def test_empty_labels_and_empty_input(spark):
    docs = documents(spark, [(1, "text")])
    untrained_model = train_quality_model(docs, labels(spark, []))
    assert_rows_equal(score_quality(docs, untrained_model), [(1, 0.5)])
    assert score_quality(documents(spark, []), untrained_model).isEmpty()
    assert_rows_equal(drop_low_quality(docs, untrained_model), [(1, "text")])
    assert drop_low_quality(documents(spark, []), untrained_model).isEmpty()
