"""The static join parses each order payload once."""

from tidewater.plans import static_join
from tidewater.sources.tables import read_table


def test_static_join_parses_payload_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    orders = read_table(spark, folder, "order_feed")
    joined = static_join.listed_orders(orders, read_table(spark, folder, "company_sheet"))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") <= 1
    assert not any("Filter" in line and "from_json" in line for line in plan.splitlines())
