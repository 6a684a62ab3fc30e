"""Joins on time, table changes, traffic summaries and click predictions, each against a plain version on small rows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lodestar.functions.logs import hour_start, parse_access_lines
from lodestar.operators.intervals import last_before, within
from lodestar.plans import clicks, logs
from lodestar.tables import read_table

T0 = dt.datetime(2026, 3, 1)


def moments(draw, n, keys="ab"):
    return [(draw.choice([*keys, None]), draw.choice([None, *[T0 + dt.timedelta(minutes=draw.randrange(600)) for _ in range(9)]]), i) for i in range(n)]


def test_last_before_equals_a_search_of_all_events(spark):
    draw = random.Random(2)
    rows, events = moments(draw, 200), moments(draw, 60)
    found = last_before(spark.createDataFrame(rows, "k string, time timestamp, id int"), spark.createDataFrame(events, "k string, time timestamp, id int"),
                        ["k"], "time", ["id"]).collect()
    best = lambda k, t: max(((e[1], e[2]) for e in events if k and t and e[0] == k and e[1] and e[1] <= t), default=None)
    assert sorted((r["id"], r["last"] and tuple(r["last"])) for r in found) == sorted((i, best(k, t)) for k, t, i in rows)


def test_within_equals_all_pairs(spark):
    draw = random.Random(3)
    spans = [(i, t, t and t + dt.timedelta(minutes=draw.choice([-5, 0, 3, 200]))) for _, t, i in moments(draw, 80)]
    events = [(t, i) for _, t, i in moments(draw, 80)]
    found = within(spark.createDataFrame(spans, "id int, start timestamp, end timestamp"), spark.createDataFrame(events, "at timestamp, event int"),
                   "start", "end", "at").collect()
    assert sorted((r["id"], r["event"]) for r in found) == sorted((i, e) for i, a, b in spans for t, e in events if t and a and a <= t <= b)


def test_traffic_of_spans_is_close_to_the_lines(spark, medium):
    lines = parse_access_lines(read_table(spark, medium, "syslog_lines").where("type = 'nginx'")).select(
        hour_start("time").alias("hour"), "client", "bytes").collect()
    found = logs.web_traffic_spans_query(spark, medium).collect()
    assert {r["hour"] for r in found} == {r["hour"] for r in lines}
    for row in found:
        span = [r for r in lines if row["hour"] - dt.timedelta(hours=23) <= r["hour"] <= row["hour"]]
        clients = len({r["client"] for r in span})
        assert row["requests"] == len(span) and abs(row["clients"] - clients) <= max(1, 0.06 * clients)
        for share, value in ((0.5, row["bytes_p50"]), (0.95, row["bytes_p95"])):
            sizes = [r["bytes"] for r in span]
            assert value in sizes
            assert sum(b <= value for b in sizes) / len(sizes) >= share - 0.02 and sum(b < value for b in sizes) / len(sizes) <= share + 0.02


def test_click_predictions_beat_the_base_rate(spark, medium):
    """Clicked impressions get the higher probability in most pairs, and the error stays near the share of the rarer class."""
    found = clicks.click_prediction_query(spark, medium)
    assert found.columns == ["id", "click", "prediction", "probability"]
    rows = found.collect()
    assert all(r["prediction"] == (r["probability"] > 0.5) or r["probability"] == 0.5 for r in rows)
    ranks = found.select("click", F.percent_rank().over(Window.orderBy("probability")).alias("r"))
    means = {r["click"]: r["m"] for r in ranks.groupBy("click").agg(F.avg("r").alias("m")).collect()}
    clicked = sum(r["click"] for r in rows) / len(rows)
    # Mean ranks differ by the share of won pairs less one half.
    assert means[1] - means[0] + 0.5 >= 0.55
    assert sum(r["prediction"] != r["click"] for r in rows) / len(rows) <= min(clicked, 1 - clicked) + 0.05


def test_click_training_reads_finished_features(spark, small, monkeypatch):
    """The trees pass over their input many times, so codes must not be looked up again in each pass."""
    seen = []
    monkeypatch.setattr(clicks, "classifier", lambda: type("Trees", (), {"fit": lambda self, features: seen.append(features)})())
    clicks.train_click_model(clicks.distinct_impressions(read_table(spark, small, "ad_impressions")))
    plan = seen[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan and seen[0].count() > 0


def test_codes_are_looked_up_without_a_row_for_each_field(spark):
    """Whether fields are broadcast or shuffled, frequent, missing or unknown, codes equal a plain look-up, and impressions stay whole."""
    draw = random.Random(6)
    rows = [(f"i{n}", n % 2, *[draw.choice(["a", "b", f"{c}{n % 50}"]) for c in clicks.CATEGORICAL[:-3]], f"ip{n}", draw.choice([None, "m", f"m{n}"]), "1",
             *[n - 9] * len(clicks.NUMERIC)) for n in range(300)]
    imps = spark.createDataFrame(rows, ", ".join(["id string", "click int", *[f"{c} string" for c in clicks.CATEGORICAL], *[f"{c} int" for c in clicks.NUMERIC]]))
    dictionary = clicks.category_dictionary(imps.where("substring(id, 2) < 200")).checkpoint()
    codes = {(r["position"], r["value"]): r["code"] for r in dictionary.collect()}
    expected = {r[0]: ([codes.get((clicks.FIRST_POSITION + i, v), len(codes)) for i, v in enumerate(r[2:12])], [max(r[12], 0)] * len(clicks.NUMERIC)) for r in rows}
    for bound in (len(codes), len(codes) - 1, 100, 0):
        found = clicks.encode(imps, dictionary, max_broadcast_rows=bound)
        assert {r["id"]: (r["codes"], r["nums"]) for r in found.collect()} == expected
        assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
