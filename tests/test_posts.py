"""Text jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from eddyflow.plans import posts as T
from tests.compare import assert_same

CASES = [
    (T.post_word_count, T.WORD_COUNT_SQL),
    (T.hashtag_count, T.HASHTAG_COUNT_SQL),
    (T.hashtag_trends, T.HASHTAG_TRENDS_SQL),
    (T.post_hashtag_messages, T.HASHTAG_MESSAGES_SQL),
    (T.tracked_post_text, T.TRACKED_TEXT_SQL),
    (T.post_sentiment_score, T.SENTIMENT_SCORE_SQL),
    (T.sentiment_grade_count, T.GRADE_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_hashtag_edge_cases(spark):
    from pyspark.sql import functions as F

    from eddyflow.functions.text import hashtags, space_tokens

    # made-up post text for the test
    df = spark.createDataFrame([("#a #A #a, x#y # ＃b",)], "text string")
    got = df.select(F.explode(hashtags(space_tokens(F.col("text"))))).collect()
    assert [r[0] for r in got] == ["#a", "#A", "#a,", "#"]


def test_trends_are_ordered(spark, small):
    rows = T.hashtag_trends(spark, small).collect()
    keys = [(r.window_start, -r.occurrences, r.hashtag) for r in rows]
    assert keys == sorted(keys)
