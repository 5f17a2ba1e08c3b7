"""Plan shape: pruned scans, no Python in the enrichment, top-k limited before the shuffle,
and history reads limited to committed partitions."""

from pricetrail.plans import analytics, quality


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_facts_stays_in_the_jvm(spark, sf0001):
    plan = _plan(analytics.price_facts(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    scans = [line for line in plan.splitlines() if "deal_feed" in line]
    assert scans and not any("savings" in line for line in scans)


def test_deal_facts_reads_only_needed_columns(spark, sf0001):
    plan = analytics.deal_facts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and not any("steam_rating_count" in line or "last_change" in line for line in read)


def test_top_deals_limit_before_shuffle(spark, sf0001):
    df = quality.top_deals_per_day(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
