"""Test ranking metrics against hand-computed values and MLlib."""

import random

import pytest
from pyspark.mllib.evaluation import RankingMetrics

from earworm.operators.evaluation import evaluate
from tests.support import assert_same_rows, create_df

TRUTH_SCHEMA = "user_id bigint, track_string_id string, listens bigint"
LIST_SCHEMA = "user_id bigint, tracks array<string>"
CHART_SCHEMA = "rank int, track_string_id string"


@pytest.mark.parametrize(
    "listed, played, k, ndcg, ap",
    [
        pytest.param(
            "abc",
            {1: "aaaz"},
            5,
            0.613147193,
            0.5,
            id="a replayed track is relevant once",
        ),
        pytest.param(
            "abc", {1: "abcd"}, 2, 1.0, 1.0, id="a perfect list is cut at k too"
        ),
        pytest.param(
            [None, "a"],
            {1: ["a", None]},
            5,
            0.630929754,
            0.5,
            id="a null entry keeps its rank, never hits",
        ),
        pytest.param(
            "a",
            {1: "a", 2: [None]},
            5,
            0.5,
            0.5,
            id="a user without known tracks scores 0",
        ),
        pytest.param("xya", {1: "a"}, 2, 0.0, 0.0, id="a hit beyond k is none"),
        pytest.param("", {1: "a"}, 5, 0.0, 0.0, id="an empty list"),
    ],
)
def test_chart_and_per_user_metrics_match_hand_computed_values(
    spark, listed, played, k, ndcg, ap
):
    truth_df = create_df(
        spark,
        [
            (user, track, history.count(track))
            for user, history in played.items()
            for track in set(history)
        ],
        TRUTH_SCHEMA,
    )
    chart_df = create_df(spark, enumerate(listed, 1), CHART_SCHEMA)
    per_user_df = create_df(
        spark, [(user, list(listed)) for user in played], LIST_SCHEMA
    )
    for recommendations_df in (chart_df, per_user_df):
        assert_same_rows(
            evaluate(truth_df, recommendations_df, [k]).drop("users_with_list"),
            [(k, len(played), ndcg, ap)],
        )


def test_mean_metrics_match_mllib(spark, cramped):
    rng, k_values = random.Random(1), [1, 7, 100, 250]
    label_counts = [300, *(rng.randint(1, 40) for _ in range(30))]
    predictions_and_labels = [
        (rng.sample(range(400), rng.randint(1, 300)), rng.sample(range(400), n_labels))
        for n_labels in label_counts
    ]
    truth_df = create_df(
        cramped,
        [
            (user, str(track), 2)
            for user, pair in enumerate(predictions_and_labels)
            for track in pair[1]
        ],
        TRUTH_SCHEMA,
    )
    recommendations_df = create_df(
        cramped,
        [
            (user, list(map(str, pair[0])))
            for user, pair in enumerate(predictions_and_labels)
        ],
        LIST_SCHEMA,
    )

    mllib_metrics = RankingMetrics(
        spark.sparkContext.parallelize(predictions_and_labels, 1)
    )
    expected = [
        (
            k,
            len(predictions_and_labels),
            len(predictions_and_labels),
            mllib_metrics.ndcgAt(k),
            mllib_metrics.meanAveragePrecisionAt(k),
        )
        for k in k_values
    ]
    assert_same_rows(evaluate(truth_df, recommendations_df, k_values), expected)
