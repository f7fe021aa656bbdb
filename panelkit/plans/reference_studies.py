"""Reference SQL for the jobs that compare runs, peers and sources, and for slice requests."""

from __future__ import annotations

from panelkit.plans.reference_queries import (
    _CATALOG_CTES,
    _IS_ERROR,
    _META,
    _PAGE,
    ACTIVE,
    CUBE_SELECT,
    FLAT_CORE,
    MART_MANIFEST,
    RUN_CTES,
    UNION_SOURCES,
    _clean,
    _finite,
    _strip,
    _whole,
    _whole_text,
)

_POINT = "country_code, source_id, indicator_code, dimensions_json, year"

STREAM_CURRENT_VALUES = f"""WITH r AS ({FLAT_CORE.replace("run_id\n", "run_id, fetched_at\n")})
SELECT indicator_code, country_code, year, max({{'at': fetched_at, 'run': run_id, 'has': value IS NOT NULL, 'value': value}}).value AS value,
       max((fetched_at, run_id))[2] AS run_id, max(fetched_at) AS fetched_at, count(*) AS records
FROM r WHERE indicator_code <> '' AND country_code <> '' AND year IS NOT NULL GROUP BY ALL"""

RUN_REVISIONS = f"""WITH {ACTIVE},
before AS (SELECT run_id FROM load_runs WHERE status = 'loaded' AND run_id <> (SELECT run_id FROM active)
           ORDER BY loaded_at DESC, run_id DESC LIMIT 1),
a AS (SELECT DISTINCT {_POINT}, value FROM panel_facts WHERE run_id = (SELECT run_id FROM active)),
b AS (SELECT DISTINCT {_POINT}, value FROM panel_facts WHERE run_id = (SELECT run_id FROM before)),
ka AS (SELECT {_POINT}, count(*) AS n, list_sort(list(value::VARCHAR)) AS vals, max(value) AS v FROM a GROUP BY ALL),
kb AS (SELECT {_POINT}, count(*) AS n, list_sort(list(value::VARCHAR)) AS vals, max(value) AS v FROM b GROUP BY ALL),
j AS (
  SELECT coalesce(a.country_code, b.country_code) AS country_code, coalesce(a.source_id, b.source_id) AS source_id,
         coalesce(a.indicator_code, b.indicator_code) AS indicator_code, coalesce(a.dimensions_json, b.dimensions_json) AS dimensions_json,
         coalesce(a.year, b.year) AS year, a.n AS an, b.n AS bn, a.v AS av, b.v AS bv
  FROM ka a FULL JOIN kb b ON a.country_code = b.country_code AND a.source_id = b.source_id AND a.indicator_code = b.indicator_code
       AND a.dimensions_json = b.dimensions_json AND a.year IS NOT DISTINCT FROM b.year
  WHERE (SELECT count(*) FROM before) = 1 AND a.vals IS DISTINCT FROM b.vals
), c AS (
  SELECT *, CASE WHEN an > 1 OR bn > 1 THEN 'conflict' WHEN bn IS NULL THEN 'added' WHEN an IS NULL THEN 'removed'
                 WHEN bv IS NULL THEN 'filled' WHEN av IS NULL THEN 'emptied' ELSE 'revised' END AS change
  FROM j
)
SELECT {_POINT}, change, CASE WHEN change <> 'conflict' THEN bv END AS old_value, CASE WHEN change <> 'conflict' THEN av END AS new_value,
       CASE WHEN change = 'revised' AND bv <> 0 THEN (av - bv) / abs(bv) * 100 END AS percent_change
FROM c"""

VALUE_HISTORY = f"""WITH runs AS (
  SELECT run_id, row_number() OVER (ORDER BY max(loaded_at), run_id) AS place FROM load_runs WHERE status = 'loaded' GROUP BY run_id
), e AS (SELECT DISTINCT {_POINT}, value, run_id, place FROM panel_facts JOIN runs USING (run_id)),
s AS (SELECT *, place - row_number() OVER (PARTITION BY {_POINT}, value ORDER BY place) AS stretch FROM e)
SELECT {_POINT}, value, arg_min(run_id, place) AS first_run_id, arg_max(run_id, place) AS last_run_id, CAST(count(*) AS INTEGER) AS runs,
       max(place) = (SELECT max(place) FROM runs) AS is_current
FROM s GROUP BY {_POINT}, value, stretch"""

ANSWER_SLICE_REQUESTS = f"""WITH {_CATALOG_CTES},
sl AS (SELECT DISTINCT f.source_id, f.indicator_code, f.indicator_alias, f.dimensions_json, k.wide_column FROM facts f
       LEFT JOIN cat k ON k.source_id = f.source_id AND k.indicator_code = f.indicator_code AND k.dimension_signature = f.dimensions_json),
named AS (SELECT DISTINCT name, source_id, indicator_code, dimensions_json FROM (
  SELECT indicator_code AS name, * FROM sl UNION ALL SELECT indicator_alias, * FROM sl UNION ALL SELECT wide_column, * FROM sl) n
  WHERE {_strip('name')} <> ''),
asked(axes, axis, member) AS (VALUES ('none', NULL, NULL), ('world', 'Counterpart-Area', 'World'), ('multilateral', 'Counterpart-Area', 'XMU'), ('total', 'Sex', 'Total')),
fit AS (
  SELECT n.*, q.axes FROM named n JOIN asked q ON CASE WHEN q.axis IS NULL THEN len(json_keys(dimensions_json)) = 0
    ELSE json_keys(dimensions_json) = [q.axis]
         AND (json_extract_string(dimensions_json, '$."' || q.axis || '".id') = q.member OR json_extract_string(dimensions_json, '$."' || q.axis || '".value') = q.member
              OR json_extract_string(dimensions_json, '$."' || q.axis || '"') = q.member) END
), best AS (
  SELECT name, axes, count(DISTINCT (source_id, indicator_code)) AS n, min((dimensions_json, source_id, indicator_code)) AS b FROM fit GROUP BY ALL
), r AS (
  SELECT s.name AS selector, q.axes, b.b, CASE WHEN b.n > 1 THEN 'ambiguous_metric' WHEN b.n IS NULL AND q.axes = 'none' THEN 'dimension_required'
         WHEN b.n IS NULL THEN 'metric_not_found' END AS error
  FROM (SELECT DISTINCT name FROM named) s CROSS JOIN asked q LEFT JOIN best b ON b.name = s.name AND b.axes = q.axes
), extent AS (
  SELECT source_id, indicator_code, dimensions_json, count(*) AS row_count, count(DISTINCT country_code) AS country_count FROM facts GROUP BY ALL
)
SELECT r.selector, r.axes, r.error, x.source_id, x.indicator_code, x.dimensions_json, x.row_count, x.country_count
FROM r LEFT JOIN extent x ON r.error IS NULL AND x.dimensions_json = r.b[1] AND x.source_id = r.b[2] AND x.indicator_code = r.b[3]"""

# Points of series without a year that has two rows, and the groups of countries that have one row.
_STUDY_CTES = f"""{RUN_CTES},
bad AS (SELECT DISTINCT country_code, source_id, indicator_code, dimensions_json FROM facts
        GROUP BY country_code, source_id, indicator_code, dimensions_json, year HAVING count(*) > 1),
pts AS (SELECT source_id, indicator_code, dimensions_json, country_code, year, value FROM facts
        ANTI JOIN bad USING (country_code, source_id, indicator_code, dimensions_json)),
one AS (SELECT country_code, min(region_code) AS region, min(income_level_code) AS income_level FROM cdim GROUP BY country_code HAVING count(*) = 1),
groups AS (SELECT * FROM (SELECT country_code, 'region' AS grouping, region AS group_code FROM one
                          UNION ALL SELECT country_code, 'income_level', income_level FROM one) g WHERE group_code <> '')"""

PEER_BENCHMARK = f"""WITH {_STUDY_CTES},
v AS (SELECT * FROM pts JOIN groups USING (country_code) WHERE value IS NOT NULL AND year IS NOT NULL),
s AS (SELECT grouping, group_code, source_id, indicator_code, dimensions_json, year, count(*) AS n, median(value) AS med FROM v GROUP BY ALL)
SELECT grouping, group_code, source_id, indicator_code, dimensions_json, year, country_code, value, n AS peer_count, med AS peer_median,
       CAST(dense_rank() OVER (PARTITION BY grouping, group_code, source_id, indicator_code, dimensions_json, year ORDER BY value DESC) AS INTEGER) AS peer_rank,
       CASE WHEN med <> 0 THEN (value - med) / abs(med) * 100 END AS percent_difference_from_median
FROM v JOIN s USING (grouping, group_code, source_id, indicator_code, dimensions_json, year)"""

_METRIC = "source_id, indicator_code, dimensions_json"

COMMON_YEAR_RANKING = f"""WITH {_STUDY_CTES},
pop AS (SELECT DISTINCT {_METRIC}, country_code FROM pts),
size AS (SELECT {_METRIC}, count(*) AS n FROM pop GROUP BY ALL),
full_years AS (SELECT {_METRIC}, year, count(*) AS n FROM pts WHERE value IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
best AS (SELECT s.source_id, s.indicator_code, s.dimensions_json, max(f.year) AS year FROM size s LEFT JOIN full_years f
         ON f.source_id = s.source_id AND f.indicator_code = s.indicator_code AND f.dimensions_json = s.dimensions_json AND f.n = s.n GROUP BY ALL),
v AS (SELECT {_METRIC}, country_code, year, value FROM pts JOIN best USING ({_METRIC}, year)),
s AS (SELECT {_METRIC}, avg(value) AS mean_value, median(value) AS median_value FROM v GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY {_METRIC} ORDER BY value DESC) AS INTEGER) AS rank FROM v)
SELECT p.source_id, p.indicator_code, p.dimensions_json, p.country_code, b.year, r.value, r.rank, s.mean_value, s.median_value,
       CASE WHEN s.median_value <> 0 THEN (r.value - s.median_value) / abs(s.median_value) * 100 END AS percent_difference_from_median,
       CASE WHEN b.year IS NULL THEN 'no_common_year' WHEN s.median_value = 0 THEN 'zero_median' END AS warning
FROM pop p JOIN best b USING ({_METRIC}) LEFT JOIN r USING ({_METRIC}, country_code) LEFT JOIN s USING ({_METRIC})"""

SOURCE_OVERLAP = f"""WITH {_STUDY_CTES},
v AS (SELECT * FROM pts WHERE year IS NOT NULL),
m AS (SELECT {_METRIC}, count(value) AS n FROM v GROUP BY ALL),
pairs AS (SELECT a.indicator_code, a.source_id AS sa, a.dimensions_json AS da, b.source_id AS sb, b.dimensions_json AS db, a.n AS na, b.n AS nb
          FROM m a JOIN m b ON a.indicator_code = b.indicator_code AND a.source_id < b.source_id),
j AS (SELECT a.indicator_code, a.source_id AS sa, a.dimensions_json AS da, b.source_id AS sb, b.dimensions_json AS db, count(*) AS matched,
             count(*) FILTER (WHERE a.value = b.value) AS equal_values,
             median(abs(b.value - a.value) / abs(a.value) * 100) FILTER (WHERE a.value <> 0) AS med
      FROM v a JOIN v b ON a.indicator_code = b.indicator_code AND a.source_id < b.source_id AND a.country_code = b.country_code AND a.year = b.year
      WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY ALL)
SELECT indicator_code, sa AS a_source_id, da AS a_dimensions_json, sb AS b_source_id, db AS b_dimensions_json, coalesce(matched, 0) AS matched,
       na - coalesce(matched, 0) AS only_a, nb - coalesce(matched, 0) AS only_b, coalesce(equal_values, 0) AS equal_values, med AS median_percent_difference
FROM pairs LEFT JOIN j USING (indicator_code, sa, da, sb, db)"""

SCOPE_DELIVERY = f"""WITH o AS ({UNION_SOURCES}),
scope AS (SELECT DISTINCT coalesce(source_id, 2) AS source_id, upper({_strip('code')}) AS indicator_code FROM indicator_registry WHERE enabled),
h AS (SELECT run_id, source_id, indicator_code, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS missing,
             count(DISTINCT country_code) FILTER (WHERE value IS NOT NULL AND country_code <> '') AS countries,
             min(year) FILTER (WHERE value IS NOT NULL) AS first_year, max(year) FILTER (WHERE value IS NOT NULL) AS last_year FROM o GROUP BY ALL)
SELECT r.run_id, s.source_id, s.indicator_code, coalesce(n, 0) AS observations, coalesce(missing, 0) AS missing_values, coalesce(countries, 0) AS countries,
       first_year, last_year, CASE WHEN n IS NULL THEN 'absent' WHEN n = missing THEN 'empty' ELSE 'delivered' END AS status
FROM (SELECT DISTINCT run_id FROM o) r CROSS JOIN scope s LEFT JOIN h USING (run_id, source_id, indicator_code)"""

TARGET_LINK_STUDY = f"""WITH {_STUDY_CTES},
reg AS (SELECT DISTINCT coalesce(source_id, 2) AS s, code AS c, role = 'target' AS target FROM indicator_registry WHERE enabled),
pairs AS (SELECT DISTINCT x.s AS xs, x.c AS xc, y.s AS ys, y.c AS yc FROM reg x JOIN reg y ON x.target AND (x.s, x.c) <> (y.s, y.c)),
flat AS (SELECT * FROM pts WHERE dimensions_json = '{{}}' AND value IS NOT NULL),
j AS (SELECT p.*, x.country_code, x.year, x.value AS xv, y.value AS yv FROM pairs p
      JOIN flat x ON x.source_id = xs AND x.indicator_code = xc JOIN flat y ON y.source_id = ys AND y.indicator_code = yc
           AND y.country_code = x.country_code AND y.year IS NOT DISTINCT FROM x.year),
g AS (SELECT *, 'all' AS scope, '' AS group_code FROM j
      UNION ALL SELECT *, 'year', year::VARCHAR FROM j WHERE year IS NOT NULL
      UNION ALL SELECT j.*, grouping, group_code FROM j JOIN groups USING (country_code)),
r AS (SELECT *, rank() OVER (PARTITION BY xs, xc, ys, yc, scope, group_code ORDER BY xv)
              + (count(*) OVER (PARTITION BY xs, xc, ys, yc, scope, group_code, xv) - 1) / 2.0 AS xr,
             rank() OVER (PARTITION BY xs, xc, ys, yc, scope, group_code ORDER BY yv)
              + (count(*) OVER (PARTITION BY xs, xc, ys, yc, scope, group_code, yv) - 1) / 2.0 AS yr FROM g),
s AS (SELECT xs, xc, ys, yc, scope, group_code, count(*) AS n, count(DISTINCT country_code) > 1 AND count(DISTINCT year) > 1 AS pooled,
             count(DISTINCT xv) = 1 OR count(DISTINCT yv) = 1 AS flat,
             CASE WHEN count(*) >= 20 AND count(DISTINCT xv) > 1 AND count(DISTINCT yv) > 1 THEN corr(xv, yv) END AS pearson,
             CASE WHEN count(*) >= 20 AND count(DISTINCT xv) > 1 AND count(DISTINCT yv) > 1 THEN corr(xr, yr) END AS spearman
      FROM r GROUP BY ALL),
a AS (SELECT * FROM s UNION ALL SELECT *, 'all', '', 0, false, false, NULL, NULL FROM pairs p
      WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.xs = p.xs AND s.xc = p.xc AND s.ys = p.ys AND s.yc = p.yc))
SELECT xs AS x_source_id, xc AS x_indicator_code, ys AS y_source_id, yc AS y_indicator_code, scope, group_code, n AS sample, pearson, spearman,
       list_filter(['association_only', CASE WHEN pooled THEN 'pooled' END, CASE WHEN n < 20 THEN 'small_sample' WHEN flat THEN 'zero_variance' END],
                   lambda w: w IS NOT NULL) AS warnings
FROM a"""

BUILD_MARTS = f"""WITH {ACTIVE},
lm AS (SELECT DISTINCT * FROM panel_facts WHERE run_id = (SELECT run_id FROM active)),
cells AS (SELECT country_code, year, source_id, indicator_code, dimensions_json, count(*) AS n, max(value) AS value FROM lm WHERE year IS NOT NULL GROUP BY ALL)
SELECT (SELECT run_id FROM active) AS run_id, m.* EXCLUDE (complete_grid, configured_column_aliases, configured_country_labels),
       (SELECT count(value) FILTER (WHERE n = 1) FROM cells) AS filled_cells, (SELECT count(*) FILTER (WHERE n > 1) FROM cells) AS conflict_cells
FROM ({MART_MANIFEST}) m"""

DASHBOARD_MART = f"""WITH {RUN_CTES},
names(source_id, indicator_code, name) AS (VALUES (2, 'NV.OUT.TOTL.KN', 'output_total'), (6, 'DX.DOD.TOTL.CD', 'debt_total'), (6, 'DX.INT.PAID.CD', 'interest_paid')),
f AS (SELECT DISTINCT facts.*, names.name FROM facts JOIN names USING (source_id, indicator_code) WHERE dimensions_json = '{{}}' AND year BETWEEN 2000 AND 2024),
cells AS (SELECT country_code, year, name, count(*) AS n, CASE WHEN count(*) = 1 THEN max(value) END AS value FROM f GROUP BY ALL),
grid AS (SELECT country_code, CAST(y AS INTEGER) AS year FROM (SELECT DISTINCT country_code FROM f)
         CROSS JOIN (SELECT unnest(range((SELECT min(year) FROM f), (SELECT max(year) FROM f) + 1)) AS y)),
w AS (SELECT g.country_code, g.year, max(value) FILTER (WHERE name = 'output_total') AS o, max(value) FILTER (WHERE name = 'debt_total') AS d,
             max(value) FILTER (WHERE name = 'interest_paid') AS i, list_sort(coalesce(list(name) FILTER (WHERE n > 1), [])) AS conflicts
      FROM grid g LEFT JOIN cells c ON c.country_code = g.country_code AND c.year = g.year GROUP BY ALL),
c AS (SELECT country_code, min({{'a': country_name, 'b': region_name, 'c': income_level_name, 'd': latitude, 'e': longitude, 'f': capital_city}}) AS c
      FROM cdim GROUP BY country_code)
SELECT w.country_code, nullif(c.c.f, '') AS country_label, c.c.a AS country_name, c.c.b AS region_name, year, o AS output_total, d AS debt_total,
       i AS interest_paid, CASE WHEN o <> 0 THEN d / o * 100 END AS debt_to_output_pct, conflicts
FROM w LEFT JOIN c USING (country_code)"""

_REQUEST = "run_id, dataset, source_id, request_id"
_CUBE_TEXT = '[{"variable":[{"concept":"VARCHAR","id":"VARCHAR","value":"VARCHAR"}],"value":"VARCHAR"}]'
_FLAT_TEXT = '[{"indicator":{"id":"VARCHAR"},"countryiso3code":"VARCHAR","date":"VARCHAR","value":"VARCHAR"}]'

REPLAY_LANDED_REQUESTS = f"""WITH p AS ({_PAGE} WHERE dataset IN ('observation', 'cube')),
m AS (
  SELECT *, {_META} AS meta, list_filter(CASE WHEN json_type(jb) = 'OBJECT' THEN CASE json_type(jb, '$.source')
              WHEN 'ARRAY' THEN from_json(json_extract(jb, '$.source'), '["JSON"]') WHEN 'OBJECT' THEN [json_extract(jb, '$.source')] END END,
            lambda x: json_extract_string(x, '$.id') = source_id::VARCHAR)[1] AS own
  FROM p WHERE jb IS NOT NULL AND NOT {_IS_ERROR}
), u AS (
  SELECT *, CASE WHEN dataset = 'cube' THEN json_extract(own, '$.data') ELSE json_extract(jb, '$[1]') END AS recs FROM m
  WHERE CASE WHEN dataset = 'cube' THEN own IS NOT NULL ELSE json_type(jb) = 'ARRAY' AND coalesce(json_type(jb, '$[1]'), 'NULL') IN ('NULL', 'ARRAY') END
    AND {_whole_text('page')} AND {_whole_text('pages')} AND {_whole_text('total')} AND {_whole_text('per_page', True)}
    AND TRY_CAST(json_extract_string(meta, '$.page') AS BIGINT) = page_no
), first AS (
  SELECT {_REQUEST}, page_no, TRY_CAST(json_extract_string(meta, '$.pages') AS BIGINT) AS declared, recs FROM u
  QUALIFY row_number() OVER (PARTITION BY {_REQUEST}, page_no ORDER BY fetched_at, body) = 1
), ok AS (
  SELECT {_REQUEST} FROM first GROUP BY ALL
  HAVING min(declared) = max(declared) AND min(page_no) = 1 AND max(page_no) = max(declared) AND count(*) = max(declared)
), kept AS (SELECT * FROM first SEMI JOIN ok USING ({_REQUEST}) WHERE json_type(recs) = 'ARRAY'),
flat AS (SELECT run_id, request_id, page_no, source_id, unnest(from_json(recs, '{_FLAT_TEXT}')) AS r FROM kept WHERE dataset = 'observation'),
cube_records AS (SELECT run_id, request_id, page_no, source_id, d.variable, d.value FROM (
  SELECT *, unnest(from_json(recs, '{_CUBE_TEXT}')) AS d FROM kept WHERE dataset = 'cube'))
SELECT run_id, request_id, page_no, source_id, upper({_clean('r.indicator.id')}) AS indicator_code, upper({_clean('r.countryiso3code')}) AS country_code,
       {_whole('r.date')} AS year, {_finite('r.value')} AS value, '{{}}' AS dimensions_json FROM flat
UNION ALL
SELECT run_id, request_id, page_no, source_id, indicator_code, country_code, year, value, dimensions_json
FROM ({CUBE_SELECT.replace('cube_obs', 'cube_records').replace('r.run_id', 'r.run_id, r.request_id, r.page_no')})"""

REFERENCE_STUDIES = {
    "replay_landed_requests": REPLAY_LANDED_REQUESTS,
    "build_marts": BUILD_MARTS,
    "dashboard_mart": DASHBOARD_MART,
    "peer_benchmark": PEER_BENCHMARK,
    "common_year_ranking": COMMON_YEAR_RANKING,
    "source_overlap": SOURCE_OVERLAP,
    "scope_delivery": SCOPE_DELIVERY,
    "target_link_study": TARGET_LINK_STUDY,
    "stream_current_values": STREAM_CURRENT_VALUES,
    "run_revisions": RUN_REVISIONS,
    "value_history": VALUE_HISTORY,
    "answer_slice_requests": ANSWER_SLICE_REQUESTS,
}
