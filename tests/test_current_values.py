"""The stream of current values against the same rules over the whole table, with late, repeated and unusable records."""

from datetime import datetime, timedelta

from conftest import rows

from panelkit.schemas import FLAT_OBS
from panelkit.session import scratch_dir
from panelkit.streaming import current_values, landed_observations


def record(indicator, country, year, value, run, day):
    # Made-up observation as a statistics API would send it.
    return (2, (indicator, "name"), ("XX", "name"), country, year, value, "", "", "0", run, 1, datetime(2025, 1, 1) + timedelta(days=day))


WAVES = [
    [
        record("GDP", "qaa", "2001", "5", "r2", 40), record("GDP", "QAA", "2001", "4", "r1", 1),
        record("GDP", "QBB", "2001", "7", "r1", 3), record("GDP", "QBB", "2001", "", "r1", 3),
        record("GDP", "QCC", "2001", "1", "r1", 2), record(" ", "QCC", "2001", "1", "r1", 2), record("GDP", "QDD", "n/a", "1", "r1", 2),
    ],
    [
        record("GDP", "QAA", "2001.0", "9", "r0", 39),  # arrives last, but is older
        record("GDP", "QBB", "2001", "..", "r2", 50),  # a later NULL replaces a value
        record("GDP", "QCC", "2001", "3", "r0", 2), record("GDP", "QCC", "2001", "2", "r1", 2), record("GDP", None, "2001", "1", "r1", 2),
    ],
    [record("GDP", "QAA", "2001", "4", "r1", 1), record("POP", "QAA", "2001", "8", "r1", 1)],
]


def test_restarts_and_late_records(spark):
    base = scratch_dir(spark, "test-current")
    for i, wave in enumerate(WAVES):
        spark.createDataFrame(wave, FLAT_OBS).write.parquet(f"{base}/landing/{i}")
        landed_observations.run_until_caught_up(current_values.start(spark, f"{base}/landing/*", f"{base}/aside", f"{base}/checkpoint"))
    # A run without new files changes nothing.
    landed_observations.run_until_caught_up(current_values.start(spark, f"{base}/landing/*", f"{base}/aside", f"{base}/checkpoint"))
    found = current_values.current_values(spark, f"{base}/checkpoint")
    day = lambda n: datetime(2025, 1, 1) + timedelta(days=n)
    assert rows(found) == [
        ("GDP", "QAA", 2001, 5.0, "r2", day(40), 4), ("GDP", "QBB", 2001, None, "r2", day(50), 3),
        ("GDP", "QCC", 2001, 2.0, "r1", day(2), 3), ("POP", "QAA", 2001, 8.0, "r1", day(1), 1),
    ]
    assert rows(current_values.batch_values(spark.createDataFrame(sum(WAVES, []), FLAT_OBS))) == rows(found)
    aside = spark.read.parquet(f"{base}/aside")
    assert sorted(r.reason for r in aside.collect()) == ["blank_country", "blank_indicator", "no_year"]
