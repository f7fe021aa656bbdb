import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelkit.schemas import ETL_RUN, LANDED_PAGES, PANEL_FACTS
from panelkit.streaming import landed_observations as S

# Made-up landed pages: a good page, a NULL record list, an API error body,
# truncated JSON, a repeated page and a cube page whose source is a list.
BODIES = [
    ("r1", "country", 1, '[{"page": 1, "pages": 3, "per_page": "50", "total": 3}, [{"id": " qag ", "name": "Solmori", "longitude": -55.5, "region": {"id": "NA", "value": "Aggregates"}}]]'),
    ("r1", "country", 1, '[{"page": 1, "pages": 3, "per_page": "50", "total": 3}, [{"id": " qag ", "name": "Solmori", "longitude": -55.5, "region": {"id": "NA", "value": "Aggregates"}}]]'),
    ("r1", "country", 3, '[{"page": 3, "pages": 4, "per_page": 50, "total": 3}, null]'),
    ("r2", "country", 1, '[{"message": [{"id": "175", "value": "not found"}]}]'),
    ("r2", "country", 2, '[{"page": 2, "pages": 2, "per_pa'),
    ("r3", "cube", 1, '{"page": 1, "pages": 1, "per_page": 10, "total": 1, "source": [{"id": "6", "name": "Debt", "data": [{"variable": [{"concept": "Country", "id": "QAG", "value": "Solmori"}], "value": 2.5}, {"variable": [], "value": null}]}]}'),
    ("r4", "cube", 1, '{"page": 1, "pages": 1, "per_page": 10, "total": 1, "source": {"id": "3", "name": "Survey", "data": []}}'),
]


@pytest.fixture
def pages(spark):
    rows = [(r, d, 6, p, b, "run1", None) for r, d, p, b in BODIES]
    return spark.createDataFrame(rows, LANDED_PAGES)


def _fact(spark, run, n):
    rows = [{"source_id": 2, "indicator_code": "X", "country_code": "DEU", "year": 2000 + i, "value": float(i),
             "dimensions_json": "{}", "run_id": run} for i in range(n)]
    return spark.createDataFrame(rows, PANEL_FACTS)


def test_stream_equals_batch_across_restart(spark, data_dir):
    pages = spark.read.schema(LANDED_PAGES).parquet(os.path.join(data_dir, "odd", "landed_pages.parquet"))
    base = tempfile.mkdtemp(prefix="stream-")
    landing, sink, quarantine, ckpt = (os.path.join(base, p) for p in ("landing", "sink", "quarantine", "ckpt"))
    days = [r[0] for r in pages.select(F.to_date("fetched_at")).distinct().orderBy(1).collect()]
    half = max(1, len(days) // 2)
    for wave in (days[:half], days[half:]):
        for d in wave:
            pages.where(F.to_date("fetched_at") == F.lit(d)).write.mode("append").parquet(os.path.join(landing, f"day={d}"))
        S.run_until_caught_up(S.start(spark, os.path.join(landing, "*"), sink, quarantine, ckpt))
    # A third run with nothing new must not add or repeat anything.
    S.run_until_caught_up(S.start(spark, os.path.join(landing, "*"), sink, quarantine, ckpt))
    got = S.stream_result(spark, sink)
    want = S.batch_result(pages)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
