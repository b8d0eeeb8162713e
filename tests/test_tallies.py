"""Laws of the tally jobs."""

from table_checks import data_dir
from voxtally.plans import tallies


def test_shares_never_exceed_hundred(spark):
    df = tallies.answer_shares(spark, data_dir("sf0.01"))
    over = df.groupBy("poll_id").sum("percent").filter("`sum(percent)` > 100").count()
    assert over == 0


def test_counts_never_exceed_votes(spark):
    d = data_dir("sf0.01")
    counted = tallies.vote_counts(spark, d).groupBy().sum("vote_count").first()[0]
    votes = spark.read.parquet(d + "/poll_votes.parquet").count()
    assert counted <= votes
