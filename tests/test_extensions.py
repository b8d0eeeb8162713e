"""Extension points: metric plug-ins, score specs, edit hooks and render hooks."""

from pyspark.sql import functions as F

from table_checks import data_dir
from voxtally.functions.text import clean_text, rendered
from voxtally.operators.scoring import ScoreSpec, register_metric
from voxtally.plans import edits
from voxtally.sources.tables import Tables


def test_custom_metric_in_score(spark):
    t = Tables(spark, data_dir("sf0.001"))
    register_metric("always_one", lambda tables, s: tables.polls.select("poll_id", F.lit(1.0).alias("value")))
    spec = ScoreSpec(metrics=("always_one",), decay=False)
    scores = spec.score(t, "2026-06-01T00:00:00Z")
    assert scores.count() == t.polls.count()
    assert scores.filter("metric_mean <> 1.0 or score <> 1.0").count() == 0


def test_decay_halves_at_half_life(spark):
    # Made-up single poll created exactly one half-life before the scoring time.
    polls = spark.createDataFrame(
        [("p1", 7, "2026-05-22T00:00:00Z")], "poll_id string, group_id long, created string"
    ).select("poll_id", "group_id", F.col("created").cast("timestamp").alias("created_utc"))
    from voxtally.operators.scoring import poll_score
    metric = polls.select("poll_id", F.lit(0.8).alias("value"))
    row = poll_score(polls, [metric], "2026-06-01T00:00:00Z", half_life_days=10).first()
    assert abs(row.score - 0.4) < 1e-12


def test_before_hook_runs_before_validation(spark):
    d = data_dir("odd")
    plain = {r.edit_id: r.reject_reason for r in edits.apply_poll_edits(spark, d).collect()}

    def name_everything(df):
        return df.withColumn("name", F.coalesce(F.when(F.col("name") != "", F.col("name")), F.lit("untitled")))

    hooked = {r.edit_id: r.reject_reason for r in edits.apply_poll_edits(spark, d, before_hooks=[name_everything])
              .collect()}
    assert "name_missing" in plain.values()
    assert "name_missing" not in hooked.values()


def test_render_hook(spark):
    df = spark.createDataFrame([("<b>Hi</b> &amp; bye",)], "d string")
    shown = df.select(rendered("d", "email", {"email": clean_text}).alias("e"),
                      rendered("d", "raw", {"email": clean_text}).alias("r")).first()
    assert shown.e == "Hi & bye" and shown.r == "<b>Hi</b> &amp; bye"
