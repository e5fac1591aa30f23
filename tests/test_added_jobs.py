"""Laws of the jobs that extend the advisory and status reports."""

from pyspark.sql import functions as F

from harvestry import jobs


def test_request_backlog_accounts_for_every_request(spark, sf001):
    backlog = jobs.request_backlog(spark, sf001)
    totals = backlog.agg(F.sum("requests"), F.sum("answerable"), F.sum("unanswerable")).collect()[0]
    distinct_requests = jobs.requests(spark, sf001).select("request_id").distinct().count()
    assert totals[0] == distinct_requests == totals[1] + totals[2]
    matched = jobs.request_match_report(spark, sf001).where(F.col("outcome") == "matched").count()
    assert totals[1] == matched
