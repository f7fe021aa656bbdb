"""Requests for one slice of a metric, and what a run delivered of its scope."""

from conftest import rows

from panelkit.operators import scope

AREA, SEX = '{"Counterpart-Area":{"id":"WLD","value":"World"}}', '{"Sex":"Total"}'
BOTH = '{"Counterpart-Area":{"id":"WLD","value":"World"},"Sex":"Total"}'


def answers(spark, slices, requests):
    named = spark.createDataFrame(slices, "name string, source_id int, indicator_code string, dimensions_json string")
    asked = spark.createDataFrame([(s, str(i), m) for i, (s, m) in enumerate(requests)], "selector string, axes string, members map<string,string>")
    found = {r.axes: r for r in scope.answer_slice_requests(asked, named).collect()}
    assert len(found) == len(requests)
    return [found[str(i)].error or (found[str(i)].source_id, found[str(i)].dimensions_json) for i in range(len(requests))]


def test_slices_by_member(spark):
    slices = [("debt", 6, "D", s) for s in (AREA, SEX, BOTH)] + [("flat", 2, "F", "{}"), ("flat", 2, "F", "{}")]
    assert answers(spark, slices, [
        ("debt", {"Counterpart-Area": "World"}), ("debt", {"Counterpart-Area": "WLD"}), ("debt", {"Counterpart-Area": "world"}),
        ("debt", {"Sex": "Total"}), ("debt", {"Sex": "Total", "Counterpart-Area": "WLD"}), ("debt", {"Sex": "Total", "Counterpart-Area": "XXX"}),
        ("debt", {}), ("flat", {}), ("flat", {"Sex": "Total"}), ("nothing", {}), ("Debt", {}),
    ]) == [
        (6, AREA), (6, AREA), "metric_not_found", (6, SEX), (6, BOTH), "metric_not_found",
        "dimension_required", (2, "{}"), "metric_not_found", "metric_not_found", "metric_not_found",
    ]


def test_several_metrics_or_slices(spark):
    twin = '{"Sex":{"id":"_T","value":"Total"}}'
    slices = [("x", 2, "M", "{}"), ("x", 3, "M", "{}"), ("y", 3, "M", SEX), ("y", 3, "M", twin), ("z", 3, "M", "not json"), ("z", 3, "M", None)]
    assert answers(spark, slices, [("x", {}), ("y", {"Sex": "Total"}), ("z", {})]) == ["ambiguous_metric", (3, min(SEX, twin)), "metric_not_found"]


def test_delivered_scope(spark):
    observations = spark.createDataFrame([
        ("r1", 2, "A", "QAA", 2001, 1.0), ("r1", 2, "A", "QAA", 2001, 1.0), ("r1", 2, "A", "", 2000, 3.0), ("r1", 2, "A", "QBB", 1990, None),
        ("r1", 3, "A", "QAA", 2001, 1.0), ("r2", 2, "B", "QAA", 2001, None),
    ], "run_id string, source_id int, indicator_code string, country_code string, year int, value double")
    wanted = spark.createDataFrame([(2, "A"), (2, "B"), (2, "B")], "source_id int, indicator_code string")
    assert rows(scope.delivered_scope(observations, wanted)) == [
        ("r1", 2, "A", 4, 1, 1, 2000, 2001, "delivered"), ("r1", 2, "B", 0, 0, 0, None, None, "absent"),
        ("r2", 2, "A", 0, 0, 0, None, None, "absent"), ("r2", 2, "B", 1, 1, 0, None, None, "empty"),
    ]
