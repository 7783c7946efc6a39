"""Plan checks: pruned scans, no Python outside the status fold, bounded join state."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.plans import records, word_count
from tidewater.sources.topics import dump_topic
from tidewater.streaming.runner import run_available
from tidewater.streaming.tables import KeyedTable

from .conftest import as_multiset
from .streams import ScriptedTopic

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_record_jobs_read_only_needed_columns(spark, data_root):
    plan = plan_of(records.order_interval_filter(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    plan = plan_of(records.word_decode(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_word_count_plan_is_native_with_partial_aggregation(spark, data_root):
    stream = word_count.word_counts(dump_topic(spark, f"{data_root}/sf0.001", "word_feed").read_stream())
    words = ScriptedTopic(spark, "plan-words")
    query = (
        stream.writeStream.outputMode("update")
        .format("noop")
        .option("checkpointLocation", f"{words.run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    plan = query._jsq.streamingQuery().lastExecution().executedPlan().toString()
    assert "partial_count" in plan and "StateStoreSave" in plan
    assert not any(node in plan for node in PYTHON_NODES)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=12), st.integers(1, 3))
def test_word_count_independent_of_batching(spark, words, splits):
    # Made-up words, split into micro-batches at arbitrary points.
    topic = ScriptedTopic(spark, "prop-words")
    table = KeyedTable(spark, f"{topic.run}/counts", word_count.COUNT_SCHEMA, keys=("word",))
    vocab = ["red", "Red", " red", "", "it's", None]
    values = [vocab[w] for w in words]
    size = max(1, len(values) // splits)
    for i in range(0, len(values), size):
        topic.add([(None, v, i + j) for j, v in enumerate(values[i:i + size])])
        run_available(word_count.word_count_writer(topic.stream(), table, f"{topic.run}/checkpoint"))
    expected = {}
    for v in values:
        expected[v] = expected.get(v, 0) + 1
    assert as_multiset(table.current().collect()) == as_multiset(expected.items())
