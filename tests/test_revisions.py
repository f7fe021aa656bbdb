"""Differences between runs and the history of values, worked out by hand."""

from conftest import rows

from panelkit.operators import revisions

FACTS = "run_id string, country_code string, source_id int, indicator_code string, dimensions_json string, year int, value double"


def facts(spark, *points):
    """(run, country, year, value) rows of one metric."""
    return spark.createDataFrame([(run, c, 2, "M", "{}", y, v) for run, c, y, v in points], FACTS)


def test_each_kind_of_change(spark):
    table = facts(
        spark,
        ("old", "SAME", 2001, 4.0), ("new", "SAME", 2001, 4.0), ("new", "SAME", 2001, 4.0),
        ("old", "NULLS", None, None), ("new", "NULLS", None, None),
        ("new", "ADD", 2001, None),
        ("old", "GONE", 2001, 7.0),
        ("old", "FILL", None, None), ("new", "FILL", None, 1.5),
        ("old", "EMPTY", 2001, 3.0), ("new", "EMPTY", 2001, None),
        ("old", "UP", 2001, -8.0), ("new", "UP", 2001, -6.0),
        ("old", "ZERO", 2001, 0.0), ("new", "ZERO", 2001, 5.0),
        ("old", "TWO", 2001, 1.0), ("new", "TWO", 2001, 1.0), ("new", "TWO", 2001, None),
        ("old", "BOTH", 2001, 1.0), ("old", "BOTH", 2001, 2.0), ("new", "BOTH", 2001, 2.0), ("new", "BOTH", 2001, 1.0),
        ("other", "UP", 2001, 99.0),
    )
    found = {r.country_code: (r.change, r.old_value, r.new_value, r.percent_change) for r in revisions.run_revisions(table, "old", "new").collect()}
    assert found == {
        "ADD": ("added", None, None, None), "GONE": ("removed", 7.0, None, None), "FILL": ("filled", None, 1.5, None),
        "EMPTY": ("emptied", 3.0, None, None), "UP": ("revised", -8.0, -6.0, 25.0), "ZERO": ("revised", 0.0, 5.0, None),
        "TWO": ("conflict", None, None, None),
    }


def test_history_keeps_stretches_apart(spark):
    table = facts(
        spark,
        *[(run, "A", 2001, 1.0) for run in ("r1", "r2", "r4", "r4")],  # gone in r3, back in r4
        ("r3", "A", 2001, None), ("r2", "B", None, 5.0), ("r3", "B", None, 5.0), ("failed", "B", None, 6.0),
    )
    # r2 was loaded before r1; the failed run neither counts nor breaks a stretch.
    runs = spark.sql("""select * from values ('r2', timestamp'2025-01-01', 'loaded'), ('r1', timestamp'2025-01-02', 'loaded'),
        ('failed', timestamp'2025-01-03', 'failed'), ('r3', timestamp'2025-01-04', 'loaded'), ('r3', timestamp'2025-01-01', 'loaded'),
        ('r4', timestamp'2025-01-05', 'loaded') as t(run_id, loaded_at, status)""")
    history = revisions.value_history(table, runs).select("country_code", "value", "first_run_id", "last_run_id", "runs", "is_current")
    assert rows(history) == [
        ("A", 1.0, "r2", "r1", 2, False), ("A", 1.0, "r4", "r4", 1, True), ("A", None, "r3", "r3", 1, False),
        ("B", 5.0, "r2", "r2", 1, False), ("B", 5.0, "r3", "r3", 1, False),
    ]


def test_history_gives_back_every_run(spark):
    """The rows whose stretch covers a run are that run's distinct values."""
    import random

    rng = random.Random(3)
    names = [f"r{i}" for i in range(9)]
    points = {(run, rng.choice("ABC"), rng.choice([None, 2001]), rng.choice([None, 1.0, 2.0])) for run in names for _ in range(6)}
    runs = spark.createDataFrame([(n, i, "loaded") for i, n in enumerate(names)], "run_id string, loaded_at long, status string")
    history = revisions.value_history(facts(spark, *points), runs).collect()
    for place, run in enumerate(names):
        covered = [(run, h.country_code, h.year, h.value) for h in history if names.index(h.first_run_id) <= place <= names.index(h.last_run_id)]
        assert len(covered) == len(set(covered)) and set(covered) == {p for p in points if p[0] == run}


def test_larger_runs_are_dealt_out_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(revisions, "ROWS_PER_TASK", 10)
    points = [(run, "K1", 2, f"M{i}", "{}", 2011, float(i + (run == "b" and i % 2))) for run in "ab" for i in range(50)]
    found = revisions.run_revisions(spark.createDataFrame(points, FACTS), "a", "b")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and ", 11), REPARTITION_BY_NUM" in plan
    assert found.count() == 25
