"""Reports whose rules the tables alone don't show, on made-up rows."""

from textscore.operators.head import TOPIC_COLUMNS
from textscore.operators.reports import top_posts_per_topic


def test_nearly_equal_scores_are_tied(spark):
    # Made-up scores: 4 and 2 are tied with 9, though 9 is a little higher; 1 is clearly lower; 30 to 39 are equal.
    scores = {9: 0.6 + 4e-13, 4: 0.6, 2: 0.6 - 4e-13, 1: 0.6 - 1e-6, **{i: 0.5 for i in range(30, 40)}}
    rows = [(i, 1, *[s] * 5) for i, s in scores.items()] + [(7, 1, *[None] * 5), (5, 2, *[0.5] * 5)]
    df = spark.createDataFrame(rows, "post_id long, encoder_version int, " + ", ".join(f"{c} double" for c in TOPIC_COLUMNS))
    for k, expected in [(1, [2]), (2, [2, 4]), (6, [2, 4, 9, 1, 30, 31])]:
        got = top_posts_per_topic(df, k).where("topic = 'politics' and encoder_version = 1").orderBy("rank_no").collect()
        assert [r.post_id for r in got] == expected and [r.rank_no for r in got] == list(range(1, len(expected) + 1))
