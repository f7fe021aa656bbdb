"""Reference SQL for jobs whose result plain SQL can state: the normalizations,
the run views and the panel queries over the active run.  Each constant is one
statement over the tables registered as views under their names; shared
pieces (white-space stripping, number reading, the active run and its
dimensions) are composed from the fragments below."""

from __future__ import annotations

# White space stripped from both ends of a text: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, space, next-line, no-break space and the Unicode
# space, line and paragraph separators.
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _clean(x: str) -> str:
    return f"coalesce({_strip(x)}, '')"


def _blank_null(x: str) -> str:
    return f"nullif({_strip(x)}, '')"


def _finite(x: str) -> str:
    s = _strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '{NUMBER}') AND isfinite(TRY_CAST({s} AS DOUBLE)) "
        f"THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def _whole(x: str) -> str:
    d = _finite(x)
    return f"(CASE WHEN {d} = floor({d}) AND abs({d}) < 2147483648 THEN CAST({d} AS INTEGER) END)"


def _int_text(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END)"


def _slug(x: str, sep: str = "_") -> str:
    return f"trim(regexp_replace(lower({x}), '[^a-z0-9]+', '{sep}', 'g'), '{sep}')"


ACTIVE = (
    "active AS (SELECT run_id FROM load_runs WHERE status = 'loaded' "
    "ORDER BY loaded_at DESC, run_id DESC LIMIT 1)"
)

COUNTRY_SELECT = f"""
  SELECT upper({_clean('id')}) AS country_code, upper({_clean('iso2Code')}) AS iso2_code,
         {_clean('name')} AS country_name, {_clean('region.id')} AS region_code, {_clean('region.value')} AS region_name,
         {_clean('adminregion.id')} AS admin_region_code, {_clean('adminregion.value')} AS admin_region_name,
         {_clean('incomeLevel.id')} AS income_level_code, {_clean('incomeLevel.value')} AS income_level_name,
         {_clean('lendingType.id')} AS lending_type_code, {_clean('lendingType.value')} AS lending_type_name,
         {_clean('capitalCity')} AS capital_city, {_finite('longitude')} AS longitude, {_finite('latitude')} AS latitude,
         (upper({_clean('region.id')}) = 'NA' OR lower({_clean('region.value')}) IN ('aggregate', 'aggregates')) AS is_aggregate,
         run_id
  FROM geo_units"""

INDICATOR_SELECT = f"""
  SELECT {_int_text('source.id')} AS source_id, {_clean('source.value')} AS source_name, {_clean('id')} AS indicator_code,
         coalesce({_blank_null('name')}, {_blank_null('value')}, '') AS indicator_name,
         {_blank_null('unit')} AS source_unit, {_clean('sourceNote')} AS source_note,
         {_clean('sourceOrganization')} AS source_organization,
         coalesce(array_to_string(list_filter(list_transform(topics, lambda t: {_clean('t.id')}), lambda v: v <> ''), '|'), '') AS topic_ids,
         coalesce(array_to_string(list_filter(list_transform(topics, lambda t: {_clean('t.value')}), lambda v: v <> ''), '|'), '') AS topic_names,
         run_id
  FROM indicator_meta"""


def _registered(indicator_source: str) -> str:
    """apply_registry over a relation of normalized indicators."""
    first_topic = "list_filter(string_split(i.topic_names, '|'), lambda t: " + _strip("t") + " <> '')[1]"
    topic_cat = (
        f"coalesce(nullif({_slug(_strip(first_topic))}, ''), 'uncategorized')"
    )
    return f"""
  SELECT i.source_id, i.indicator_code, i.indicator_name, i.source_unit, i.source_name, i.run_id,
         CASE WHEN r.code_u IS NOT NULL THEN r.alias END AS alias,
         CASE WHEN r.code_u IS NOT NULL THEN r.name_ru END AS name_ru,
         CASE WHEN r.code_u IS NOT NULL THEN r.category ELSE {topic_cat} END AS category,
         CASE WHEN r.code_u IS NOT NULL THEN 'registry' WHEN {topic_cat} = 'uncategorized' THEN 'missing'
              ELSE 'world_bank_topic' END AS category_source,
         CASE WHEN r.code_u IS NOT NULL THEN r.role ELSE 'unassigned' END AS role,
         CASE WHEN r.code_u IS NOT NULL THEN coalesce(r.unit, {_blank_null('i.source_unit')}) ELSE {_blank_null('i.source_unit')} END AS unit,
         CASE WHEN r.code_u IS NOT NULL THEN coalesce(r.display_unit, {_blank_null('i.source_unit')}, r.unit)
              ELSE {_blank_null('i.source_unit')} END AS display_unit,
         CASE WHEN r.code_u IS NOT NULL AND r.unit IS NOT NULL THEN 'registry'
              WHEN {_blank_null('i.source_unit')} IS NOT NULL THEN 'world_bank' ELSE 'missing' END AS unit_source,
         r.code_u IS NOT NULL AS is_registered
  FROM ({indicator_source}) i
  LEFT JOIN (
    SELECT coalesce(source_id, 2) AS src, upper({_strip('code')}) AS code_u, {_blank_null('alias')} AS alias,
           {_blank_null('name_ru')} AS name_ru, {_blank_null('category')} AS category, {_blank_null('role')} AS role,
           {_blank_null('unit')} AS unit, {_blank_null('display_unit')} AS display_unit
    FROM indicator_registry
  ) r ON r.src = i.source_id AND r.code_u = upper(i.indicator_code)"""


# Active run, its fact, and its dimensions (identical rows once).
RUN_CTES = f"""{ACTIVE},
facts AS (SELECT p.* FROM panel_facts p WHERE p.run_id = (SELECT run_id FROM active)),
cdim AS (
  SELECT DISTINCT * FROM ({COUNTRY_SELECT}) c
  WHERE c.run_id = (SELECT run_id FROM active) AND NOT coalesce(c.is_aggregate, false)
),
idim AS (
  SELECT DISTINCT * FROM ({_registered(INDICATOR_SELECT)}) i WHERE i.run_id = (SELECT run_id FROM active)
)"""

# Requested countries (the run's non-aggregate entities) and metrics (enabled registry entries, empty slice).
REQUEST_CTES = """req_c AS (SELECT DISTINCT country_code FROM cdim),
req_m AS (SELECT DISTINCT coalesce(source_id, 2) AS source_id, code AS indicator_code, '{}' AS dimensions_json
          FROM indicator_registry WHERE enabled)"""

NORMALIZE_COUNTRIES = COUNTRY_SELECT

EXCLUDE_AGGREGATES = f"SELECT country_code, country_name, run_id FROM ({COUNTRY_SELECT}) c WHERE NOT coalesce(is_aggregate, false)"

NORMALIZE_INDICATORS = INDICATOR_SELECT

APPLY_REGISTRY = f"""WITH {ACTIVE}
SELECT source_id, indicator_code, alias, name_ru, category, category_source, role, unit, display_unit, unit_source, is_registered
FROM ({_registered(INDICATOR_SELECT)}) x WHERE run_id = (SELECT run_id FROM active)"""

NORMALIZE_OBSERVATIONS = f"""
SELECT 2 AS source_id, upper({_clean('indicator.id')}) AS indicator_code, {_clean('indicator.value')} AS indicator_name,
       upper({_clean('countryiso3code')}) AS country_code, {_clean('country.value')} AS country_name,
       {_whole('date')} AS year, {_finite('value')} AS value, '{{}}' AS dimensions_json, 0 AS dimension_count,
       {_blank_null('unit')} AS source_unit, {_clean('obs_status')} AS observation_status,
       {_int_text('decimal')} AS decimal_scale, {_finite('value')} IS NULL AS is_missing, run_id
FROM flat_obs"""

TIMESERIES_VIEW = f"""WITH {RUN_CTES}
SELECT f.run_id, f.source_id, f.indicator_code, coalesce(i.alias, f.indicator_alias) AS indicator_alias,
       i.indicator_name, i.name_ru AS indicator_name_ru, i.category AS indicator_category, i.unit, i.display_unit,
       f.country_code, c.country_name, c.region_name, c.income_level_name, c.longitude, c.latitude,
       f.year, f.value, f.dimensions_json, f.dimension_count, f.is_missing, f.loaded_at
FROM facts f
LEFT JOIN idim i ON i.source_id = f.source_id AND i.indicator_code = f.indicator_code
LEFT JOIN cdim c ON c.country_code = f.country_code"""

LATEST_VALUE_VIEW = f"""WITH {RUN_CTES},
s AS (
  SELECT run_id, source_id, indicator_code, country_code, dimensions_json,
         max(year) FILTER (WHERE value IS NOT NULL) AS observation_year
  FROM facts GROUP BY ALL
), v AS (
  SELECT s.*, (SELECT max(f.value) FROM facts f WHERE f.source_id = s.source_id AND f.indicator_code = s.indicator_code
               AND f.country_code = s.country_code AND f.dimensions_json = s.dimensions_json AND f.year = s.observation_year) AS value
  FROM s
)
SELECT v.run_id, v.source_id, v.indicator_code, i.alias AS indicator_alias, i.indicator_name, v.country_code,
       c.country_name, v.dimensions_json, v.observation_year, v.value
FROM v LEFT JOIN idim i USING (source_id, indicator_code) LEFT JOIN cdim c USING (country_code)"""

DATA_QUALITY_VIEW = f"""WITH {RUN_CTES},
span AS (SELECT CAST(max(year) - min(year) + 1 AS INTEGER) AS expected_years FROM facts),
s AS (
  SELECT run_id, source_id, indicator_code, country_code, dimensions_json, count(*) AS row_count,
         count(value) AS non_null_count, count(*) FILTER (WHERE value IS NULL) AS null_count,
         min(year) FILTER (WHERE value IS NOT NULL) AS first_available_year,
         max(year) FILTER (WHERE value IS NOT NULL) AS latest_available_year
  FROM facts GROUP BY ALL
)
SELECT s.run_id, s.source_id, s.indicator_code, i.alias AS indicator_alias, i.indicator_name,
       i.category AS indicator_category, s.country_code, c.country_name, s.dimensions_json, s.row_count,
       s.non_null_count, s.null_count, span.expected_years,
       round_even(s.non_null_count / span.expected_years, 4) AS coverage_ratio,
       s.first_available_year, s.latest_available_year
FROM s CROSS JOIN span LEFT JOIN idim i USING (source_id, indicator_code) LEFT JOIN cdim c USING (country_code)"""

TIMESERIES_POINTS = f"""WITH {RUN_CTES}, {REQUEST_CTES}
SELECT f.country_code, f.source_id, f.indicator_code, f.dimensions_json, f.year, f.value, f.is_missing,
       coalesce(i.alias, f.indicator_alias) AS indicator_alias, i.unit
FROM facts f
LEFT JOIN idim i ON i.source_id = f.source_id AND i.indicator_code = f.indicator_code
WHERE f.country_code IN (SELECT country_code FROM req_c)
  AND (f.source_id, f.indicator_code, f.dimensions_json) IN (SELECT (source_id, indicator_code, dimensions_json) FROM req_m)
  AND f.year BETWEEN 2000 AND 2024"""

SERIES_COVERAGE = f"""WITH {RUN_CTES}, {REQUEST_CTES},
pts AS (
  SELECT country_code, source_id, indicator_code, dimensions_json, year, value FROM facts WHERE year >= 2000
), per AS (
  SELECT country_code, source_id, indicator_code, dimensions_json, max(year) AS hi, count(DISTINCT year) AS row_count,
         list(DISTINCT year) FILTER (WHERE value IS NOT NULL) AS have
  FROM pts GROUP BY ALL
)
SELECT c.country_code, m.source_id, m.indicator_code, m.dimensions_json,
       CAST(coalesce(p.hi - 2000 + 1, 0) AS INTEGER) AS expected_years,
       CAST(coalesce(p.row_count, 0) AS INTEGER) AS row_count,
       CAST(coalesce(len(p.have), 0) AS INTEGER) AS non_null_count,
       CASE WHEN p.hi IS NULL THEN 0.0 ELSE coalesce(len(p.have), 0) / (p.hi - 2000 + 1) END AS coverage_ratio,
       CASE WHEN p.hi IS NULL THEN [] ELSE list_sort(list_filter(range(2000, p.hi + 1), lambda y: NOT list_contains(coalesce(p.have, []), y))) END AS missing_years
FROM req_c c CROSS JOIN req_m m
LEFT JOIN per p ON p.country_code = c.country_code AND p.source_id = m.source_id
  AND p.indicator_code = m.indicator_code AND p.dimensions_json = m.dimensions_json"""

LATEST_COMMON_YEAR = f"""WITH {RUN_CTES}, {REQUEST_CTES},
y AS (
  SELECT year, count(DISTINCT (country_code, source_id, indicator_code, dimensions_json)) AS n
  FROM facts
  WHERE value IS NOT NULL AND country_code IN (SELECT country_code FROM req_c)
    AND (source_id, indicator_code, dimensions_json) IN (SELECT (source_id, indicator_code, dimensions_json) FROM req_m)
  GROUP BY year
)
SELECT CAST(max(year) FILTER (WHERE n = (SELECT count(*) FROM req_c) * (SELECT count(*) FROM req_m)) AS INTEGER) AS common_year FROM y"""

SNAPSHOT_AT_YEAR = f"""WITH {RUN_CTES}, {REQUEST_CTES}
SELECT country_code, source_id, indicator_code, dimensions_json, year, value FROM facts
WHERE year = 2020 AND country_code IN (SELECT country_code FROM req_c)
  AND (source_id, indicator_code, dimensions_json) IN (SELECT (source_id, indicator_code, dimensions_json) FROM req_m)"""

SNAPSHOT_MISSING_PAIRS = f"""WITH {RUN_CTES}, {REQUEST_CTES},
have AS (
  SELECT DISTINCT country_code, source_id, indicator_code, dimensions_json FROM facts
  WHERE year = 2020 AND value IS NOT NULL
), missing AS (
  SELECT c.country_code, m.source_id, m.indicator_code, m.dimensions_json FROM req_c c CROSS JOIN req_m m
  WHERE (c.country_code, m.source_id, m.indicator_code, m.dimensions_json) NOT IN (SELECT (country_code, source_id, indicator_code, dimensions_json) FROM have)
)
SELECT country_code || ':' || source_id || ':' || indicator_code || ':' || dimensions_json AS pair_label,
       country_code, source_id, indicator_code, dimensions_json,
       row_number() OVER (ORDER BY (country_code || ':' || source_id || ':' || indicator_code || ':' || dimensions_json) COLLATE "C") AS position
FROM missing"""

LINEAR_SLOPE = f"""WITH {ACTIVE},
facts AS (SELECT * FROM panel_facts WHERE run_id = (SELECT run_id FROM active)),
bad AS (
  SELECT DISTINCT country_code, source_id, indicator_code, dimensions_json FROM facts
  GROUP BY country_code, source_id, indicator_code, dimensions_json, year HAVING count(*) > 1
)
SELECT country_code, source_id, indicator_code, dimensions_json,
       count(value) FILTER (WHERE year IS NOT NULL) AS observed_count,
       CASE WHEN count(value) FILTER (WHERE year IS NOT NULL) >= 2 THEN regr_slope(value, year) END AS linear_slope_per_year
FROM facts ANTI JOIN bad USING (country_code, source_id, indicator_code, dimensions_json)
GROUP BY ALL"""

GROWTH_VOLATILITY = f"""WITH {ACTIVE},
facts AS (SELECT * FROM panel_facts WHERE run_id = (SELECT run_id FROM active)),
bad AS (
  SELECT DISTINCT country_code, source_id, indicator_code, dimensions_json FROM facts
  GROUP BY country_code, source_id, indicator_code, dimensions_json, year HAVING count(*) > 1
), pts AS (SELECT * FROM facts ANTI JOIN bad USING (country_code, source_id, indicator_code, dimensions_json)),
steps AS (
  SELECT country_code, source_id, indicator_code, dimensions_json, value AS cur,
         lag(value) OVER w AS prev, year - lag(year) OVER w AS gap
  FROM pts WHERE value IS NOT NULL AND year IS NOT NULL
  WINDOW w AS (PARTITION BY country_code, source_id, indicator_code, dimensions_json ORDER BY year)
), series AS (SELECT DISTINCT country_code, source_id, indicator_code, dimensions_json FROM pts),
v AS (
  SELECT country_code, source_id, indicator_code, dimensions_json,
         count(*) FILTER (WHERE prev > 0 AND cur >= 0) AS k,
         stddev_pop((pow(cur / prev, 1.0 / gap) - 1) * 100) FILTER (WHERE prev > 0 AND cur >= 0) AS sd
  FROM steps GROUP BY ALL
)
SELECT s.country_code, s.source_id, s.indicator_code, s.dimensions_json, coalesce(v.k, 0) AS valid_steps,
       CASE WHEN v.k >= 2 THEN v.sd END AS annualized_change_volatility_percent
FROM series s LEFT JOIN v USING (country_code, source_id, indicator_code, dimensions_json)"""

CHECK_NO_AGGREGATES = f"""WITH {ACTIVE},
c AS (SELECT * FROM ({COUNTRY_SELECT}) x WHERE run_id = (SELECT run_id FROM active))
SELECT 'countries.no_aggregates' AS name,
       CASE WHEN count(*) FILTER (WHERE is_aggregate) > 0 THEN 'failed' ELSE 'passed' END AS status,
       count(*) FILTER (WHERE is_aggregate) AS affected_rows
FROM c"""

REFERENCE_QUERIES = {
    "normalize_countries": NORMALIZE_COUNTRIES,
    "exclude_aggregates": EXCLUDE_AGGREGATES,
    "normalize_indicators": NORMALIZE_INDICATORS,
    "apply_registry": APPLY_REGISTRY,
    "normalize_observations": NORMALIZE_OBSERVATIONS,
    "timeseries_view": TIMESERIES_VIEW,
    "latest_value_view": LATEST_VALUE_VIEW,
    "data_quality_view": DATA_QUALITY_VIEW,
    "timeseries_points": TIMESERIES_POINTS,
    "series_coverage": SERIES_COVERAGE,
    "latest_common_year": LATEST_COMMON_YEAR,
    "snapshot_at_year": SNAPSHOT_AT_YEAR,
    "snapshot_missing_pairs": SNAPSHOT_MISSING_PAIRS,
    "linear_slope": LINEAR_SLOPE,
    "growth_volatility": GROWTH_VOLATILITY,
}

# --- statistics over conflict-free points -----------------------------------
CLEAN_CTES = f"""{ACTIVE},
facts AS (SELECT * FROM panel_facts WHERE run_id = (SELECT run_id FROM active)),
bad AS (
  SELECT DISTINCT country_code, source_id, indicator_code, dimensions_json FROM facts
  GROUP BY country_code, source_id, indicator_code, dimensions_json, year HAVING count(*) > 1
),
pts AS (SELECT * FROM facts ANTI JOIN bad USING (country_code, source_id, indicator_code, dimensions_json))"""

_SINGLE_X = """
x AS (SELECT country_code, year, value AS xv FROM pts
      WHERE source_id = 2 AND indicator_code = 'NV.OUT.TOTL.KN' AND dimensions_json = '{}'),
y AS (SELECT source_id, indicator_code, country_code, year, value AS yv FROM pts
      WHERE source_id = 2 AND dimensions_json = '{}' AND indicator_code <> 'NV.OUT.TOTL.KN'),
nx AS (SELECT count(*) AS n FROM x),
ny AS (SELECT source_id, indicator_code, count(*) AS n FROM y GROUP BY ALL),
j AS (SELECT y.source_id, y.indicator_code, y.country_code, y.year, xv, yv
      FROM y JOIN x ON x.country_code = y.country_code AND x.year IS NOT DISTINCT FROM y.year),
m AS (SELECT * FROM j WHERE xv IS NOT NULL AND yv IS NOT NULL),
agg AS (
  SELECT ny.source_id, ny.indicator_code, ny.n AS ny_n,
         (SELECT count(*) FROM j WHERE j.source_id = ny.source_id AND j.indicator_code = ny.indicator_code) AS shared,
         (SELECT count(*) FROM m WHERE m.source_id = ny.source_id AND m.indicator_code = ny.indicator_code) AS sample
  FROM ny
),
mom AS (
  SELECT source_id, indicator_code, list_sort(list(DISTINCT country_code)) AS countries_used,
         list_sort(list(DISTINCT year)) AS years_used,
         count(DISTINCT country_code) > 1 AND count(DISTINCT year) > 1 AS pooled,
         covar_pop(xv, yv) AS cov, var_pop(xv) AS vx, var_pop(yv) AS vy
  FROM m GROUP BY ALL
)"""


def _pearson(n: str, cov: str, vx: str, vy: str) -> str:
    return (
        f"CASE WHEN {n} >= 3 AND {vx} > 0 AND {vy} > 0 "
        f"THEN greatest(-1.0, least(1.0, {cov} / sqrt({vx} * {vy}))) END"
    )


ALIGN_PAIRS = f"""WITH {CLEAN_CTES}, {_SINGLE_X}
SELECT a.source_id AS y_source_id, a.indicator_code AS y_indicator_code, a.sample,
       (SELECT n FROM nx) + a.ny_n - a.shared - a.sample AS dropped_pairs,
       coalesce(mom.countries_used, []) AS countries_used, coalesce(mom.years_used, []) AS years_used
FROM agg a LEFT JOIN mom USING (source_id, indicator_code)"""

PEARSON_CORRELATION = f"""WITH {CLEAN_CTES}, {_SINGLE_X}
SELECT a.source_id AS y_source_id, a.indicator_code AS y_indicator_code, a.sample,
       {_pearson('a.sample', 'mom.cov', 'mom.vx', 'mom.vy')} AS coefficient, mom.pooled
FROM agg a LEFT JOIN mom USING (source_id, indicator_code)"""

SPEARMAN_CORRELATION = f"""WITH {CLEAN_CTES}, {_SINGLE_X},
r AS (
  SELECT source_id, indicator_code,
         rank() OVER (PARTITION BY source_id, indicator_code ORDER BY xv)
           + (count(*) OVER (PARTITION BY source_id, indicator_code, xv) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY source_id, indicator_code ORDER BY yv)
           + (count(*) OVER (PARTITION BY source_id, indicator_code, yv) - 1) / 2.0 AS ry
  FROM m
), rm AS (SELECT source_id, indicator_code, covar_pop(rx, ry) AS cov, var_pop(rx) AS vx, var_pop(ry) AS vy FROM r GROUP BY ALL)
SELECT a.source_id AS y_source_id, a.indicator_code AS y_indicator_code, a.sample,
       {_pearson('a.sample', 'rm.cov', 'rm.vx', 'rm.vy')} AS coefficient
FROM agg a LEFT JOIN rm USING (source_id, indicator_code)"""

CORRELATION_MATRIX = f"""WITH {CLEAN_CTES},
mets AS (
  SELECT DISTINCT coalesce(r.source_id, 2) AS source_id, r.code AS indicator_code FROM indicator_registry r
  WHERE r.enabled AND EXISTS (SELECT 1 FROM pts p WHERE p.source_id = coalesce(r.source_id, 2)
                              AND p.indicator_code = r.code AND p.dimensions_json = '{{}}')
), pairs AS (
  SELECT a.source_id AS xs, a.indicator_code AS xc, b.source_id AS ys, b.indicator_code AS yc
  FROM mets a JOIN mets b ON (a.source_id, a.indicator_code) < (b.source_id, b.indicator_code)
), v AS (SELECT source_id, indicator_code, country_code, year, value FROM pts WHERE dimensions_json = '{{}}'),
m AS (
  SELECT p.xs, p.xc, p.ys, p.yc, a.value AS xv, b.value AS yv
  FROM pairs p
  JOIN v a ON a.source_id = p.xs AND a.indicator_code = p.xc
  JOIN v b ON b.source_id = p.ys AND b.indicator_code = p.yc AND b.country_code = a.country_code
          AND b.year IS NOT DISTINCT FROM a.year
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL
), r AS (
  SELECT xs, xc, ys, yc, xv, yv,
         rank() OVER (PARTITION BY xs, xc, ys, yc ORDER BY xv) + (count(*) OVER (PARTITION BY xs, xc, ys, yc, xv) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY xs, xc, ys, yc ORDER BY yv) + (count(*) OVER (PARTITION BY xs, xc, ys, yc, yv) - 1) / 2.0 AS ry
  FROM m
), s AS (
  SELECT xs, xc, ys, yc, count(*) AS n, covar_pop(xv, yv) AS c1, var_pop(xv) AS vx1, var_pop(yv) AS vy1,
         covar_pop(rx, ry) AS c2, var_pop(rx) AS vx2, var_pop(ry) AS vy2
  FROM r GROUP BY ALL
)
SELECT p.xs AS x_source_id, p.xc AS x_indicator_code, p.ys AS y_source_id, p.yc AS y_indicator_code,
       coalesce(s.n, 0) AS sample,
       {_pearson('s.n', 's.c1', 's.vx1', 's.vy1')} AS pearson,
       {_pearson('s.n', 's.c2', 's.vx2', 's.vy2')} AS spearman
FROM pairs p LEFT JOIN s USING (xs, xc, ys, yc)"""

COMPARISON_SUMMARY = f"""WITH {CLEAN_CTES},
pop AS (SELECT DISTINCT source_id, indicator_code, dimensions_json, country_code FROM pts),
atyear AS (SELECT source_id, indicator_code, dimensions_json, country_code, value FROM pts WHERE year = 2020 AND value IS NOT NULL)
SELECT p.source_id, p.indicator_code, p.dimensions_json, 2020 AS year,
       count(a.value) AS compared_count, avg(a.value) AS mean_value, median(a.value) AS median_value,
       coalesce(list_sort(list(p.country_code) FILTER (WHERE a.value IS NULL)), []) AS missing_countries
FROM pop p LEFT JOIN atyear a USING (source_id, indicator_code, dimensions_json, country_code)
GROUP BY p.source_id, p.indicator_code, p.dimensions_json"""

COMPARISON_REPORT = f"""WITH {CLEAN_CTES},
mets AS (SELECT DISTINCT coalesce(source_id, 2) AS source_id, code AS indicator_code FROM indicator_registry WHERE enabled),
mp AS (SELECT p.* FROM pts p JOIN mets USING (source_id, indicator_code) WHERE p.dimensions_json = '{{}}'),
pop AS (SELECT source_id, indicator_code, count(DISTINCT country_code) AS population FROM mp GROUP BY ALL),
yrs AS (
  SELECT source_id, indicator_code, year, count(DISTINCT country_code) AS n FROM mp
  WHERE value IS NOT NULL AND year IS NOT NULL GROUP BY ALL
), best AS (
  SELECT pop.source_id, pop.indicator_code, pop.population,
         max(yrs.year) FILTER (WHERE yrs.n = pop.population) AS year
  FROM pop LEFT JOIN yrs USING (source_id, indicator_code) GROUP BY ALL
), vals AS (
  SELECT b.source_id, b.indicator_code, avg(m.value) AS mean_value, median(m.value) AS median_value,
         arg_min(m.country_code, (-m.value, m.country_code)) AS top_country
  FROM best b JOIN mp m ON m.source_id = b.source_id AND m.indicator_code = b.indicator_code AND m.year = b.year
  WHERE m.value IS NOT NULL GROUP BY ALL
)
SELECT b.source_id, b.indicator_code, CAST(b.year AS INTEGER) AS year,
       CASE WHEN b.year IS NOT NULL THEN b.population ELSE 0 END AS compared_count,
       v.mean_value, v.median_value, v.top_country,
       CASE WHEN b.year IS NOT NULL THEN 0 ELSE b.population END AS missing_count
FROM best b LEFT JOIN vals v USING (source_id, indicator_code)"""

# --- panel queries over the request ------------------------------------------
SNAPSHOT_LATEST = f"""WITH {RUN_CTES}, {REQUEST_CTES},
s AS (
  SELECT source_id, indicator_code, country_code, dimensions_json,
         max(year) FILTER (WHERE value IS NOT NULL) AS observation_year
  FROM facts GROUP BY ALL
)
SELECT s.country_code, s.source_id, s.indicator_code, s.dimensions_json, s.observation_year,
       (SELECT max(f.value) FROM facts f WHERE f.source_id = s.source_id AND f.indicator_code = s.indicator_code
         AND f.country_code = s.country_code AND f.dimensions_json = s.dimensions_json AND f.year = s.observation_year) AS value
FROM s
WHERE s.country_code IN (SELECT country_code FROM req_c)
  AND (s.source_id, s.indicator_code, s.dimensions_json) IN (SELECT (source_id, indicator_code, dimensions_json) FROM req_m)"""

SNAPSHOT_COMMON_YEAR = f"""WITH {RUN_CTES}, {REQUEST_CTES},
inreq AS (
  SELECT * FROM facts WHERE country_code IN (SELECT country_code FROM req_c)
    AND (source_id, indicator_code, dimensions_json) IN (SELECT (source_id, indicator_code, dimensions_json) FROM req_m)
), y AS (
  SELECT year, count(DISTINCT (country_code, source_id, indicator_code, dimensions_json)) AS n
  FROM inreq WHERE value IS NOT NULL GROUP BY year
), cy AS (SELECT max(year) FILTER (WHERE n = (SELECT count(*) FROM req_c) * (SELECT count(*) FROM req_m)) AS y FROM y)
SELECT country_code, source_id, indicator_code, dimensions_json, year, value FROM inreq WHERE year = (SELECT y FROM cy)"""

DATA_QUALITY_SCOPE = f"""WITH {RUN_CTES}, {REQUEST_CTES},
span AS (SELECT CAST(max(year) - min(year) + 1 AS INTEGER) AS expected_years FROM facts),
s AS (
  SELECT source_id, indicator_code, country_code, dimensions_json, count(*) AS row_count,
         count(value) AS non_null_count, count(*) FILTER (WHERE value IS NULL) AS null_count,
         min(year) FILTER (WHERE value IS NOT NULL) AS first_available_year,
         max(year) FILTER (WHERE value IS NOT NULL) AS latest_available_year
  FROM facts GROUP BY ALL
)
SELECT s.country_code, s.source_id, s.indicator_code, s.dimensions_json, s.row_count, s.non_null_count, s.null_count,
       span.expected_years, round_even(s.non_null_count / span.expected_years, 4) AS coverage_ratio,
       s.first_available_year, s.latest_available_year
FROM s CROSS JOIN span
WHERE s.country_code IN (SELECT country_code FROM req_c)
  AND (s.source_id, s.indicator_code, s.dimensions_json) IN (SELECT (source_id, indicator_code, dimensions_json) FROM req_m)"""

LOOKUP_COUNTRIES = f"""WITH {RUN_CTES},
codes AS (SELECT DISTINCT upper({_clean('id')}) AS country_code FROM geo_units),
present AS (SELECT DISTINCT country_code FROM facts)
SELECT k.country_code, c.country_name, c.region_name, c.income_level_name,
       CASE WHEN p.country_code IS NULL THEN 'country_not_found' END AS error
FROM codes k LEFT JOIN present p USING (country_code)
LEFT JOIN cdim c ON p.country_code IS NOT NULL AND c.country_code = k.country_code"""

SEARCH_COUNTRIES = f"""WITH {RUN_CTES},
cand AS (
  SELECT f.country_code, c.country_name, c.region_name, c.income_level_name
  FROM (SELECT DISTINCT country_code FROM facts) f LEFT JOIN cdim c USING (country_code)
), hits AS (
  SELECT *, CASE WHEN lower(country_code) = 'dor' THEN 0 WHEN lower(country_name) = 'dor' THEN 1
                 WHEN starts_with(lower(country_name), 'dor') THEN 2 ELSE 3 END AS match_rank
  FROM cand WHERE contains(lower(country_code), 'dor') OR coalesce(contains(lower(country_name), 'dor'), false)
)
SELECT CAST(row_number() OVER (ORDER BY match_rank, country_name COLLATE "C" NULLS LAST, country_code COLLATE "C") AS INTEGER) AS position,
       country_code, country_name, region_name, income_level_name, match_rank
FROM hits ORDER BY position LIMIT 20"""

SEARCH_INDICATORS = f"""WITH {RUN_CTES},
keys AS (
  SELECT source_id, indicator_code, list_sort(list(DISTINCT dimensions_json)) AS slices, min(indicator_alias) AS f_alias
  FROM facts GROUP BY ALL
), cand AS (
  SELECT k.source_id, k.indicator_code, coalesce(i.alias, k.f_alias) AS indicator_alias, i.indicator_name,
         i.name_ru AS indicator_name_ru, i.category AS indicator_category, k.slices
  FROM keys k LEFT JOIN idim i USING (source_id, indicator_code)
), hits AS (
  SELECT *, CASE WHEN lower(indicator_code) = 'debt' THEN 0 WHEN lower(coalesce(indicator_alias, '')) = 'debt' THEN 1 ELSE 2 END AS match_rank
  FROM cand
  WHERE contains(lower(coalesce(indicator_code, '')), 'debt') OR contains(lower(coalesce(indicator_alias, '')), 'debt')
     OR contains(lower(coalesce(indicator_name, '')), 'debt') OR contains(lower(coalesce(indicator_name_ru, '')), 'debt')
)
SELECT CAST(row_number() OVER (ORDER BY match_rank, indicator_name COLLATE "C" NULLS LAST, source_id, indicator_code COLLATE "C") AS INTEGER) AS position,
       source_id || ':' || indicator_code AS metric_key, source_id, indicator_code, indicator_alias, indicator_name,
       indicator_category, slices, match_rank
FROM hits ORDER BY position LIMIT 20"""

RESOLVE_METRICS = f"""WITH {ACTIVE},
facts AS (SELECT * FROM panel_facts WHERE run_id = (SELECT run_id FROM active)),
req AS (SELECT DISTINCT request FROM (SELECT alias AS request FROM indicator_registry UNION ALL SELECT code FROM indicator_registry) r
        WHERE request IS NOT NULL),
m AS (SELECT DISTINCT source_id, indicator_code, indicator_alias, dimensions_json FROM facts),
cand AS (
  SELECT DISTINCT r.request, m.source_id, m.indicator_code, m.dimensions_json FROM req r JOIN m ON
    CASE WHEN regexp_full_match(r.request, '[0-9]+:.+')
         THEN TRY_CAST(split_part(r.request, ':', 1) AS INTEGER) = m.source_id
              AND substr(r.request, strpos(r.request, ':') + 1) = m.indicator_code
         ELSE r.request = m.indicator_alias OR r.request = m.indicator_code END
), s AS (
  SELECT request, count(*) AS n, count(DISTINCT source_id) FILTER (WHERE dimensions_json = '{{}}') AS nsrc,
         min((dimensions_json, source_id, indicator_code)) FILTER (WHERE dimensions_json = '{{}}') AS best
  FROM cand GROUP BY request
), e AS (
  SELECT r.request, s.best,
         CASE WHEN s.n IS NULL THEN 'metric_not_found' WHEN s.best IS NULL THEN 'dimension_required'
              WHEN s.nsrc > 1 THEN 'ambiguous_metric' END AS error
  FROM req r LEFT JOIN s USING (request)
)
SELECT request, CASE WHEN error IS NULL THEN best[2] END AS source_id, CASE WHEN error IS NULL THEN best[3] END AS indicator_code,
       CASE WHEN error IS NULL THEN best[1] END AS dimensions_json, error
FROM e"""

MATCH_DIMENSIONS = f"""WITH {ACTIVE},
facts AS (SELECT * FROM panel_facts WHERE run_id = (SELECT run_id FROM active))
SELECT source_id, indicator_code, country_code, year, value, dimensions_json FROM facts
WHERE CASE WHEN json_valid(dimensions_json) AND json_type(dimensions_json) = 'OBJECT' THEN
  json_keys(dimensions_json) = ['Counterpart-Area'] AND (
    coalesce(json_extract_string(dimensions_json, '$."Counterpart-Area".id') = 'World', false)
    OR coalesce(json_extract_string(dimensions_json, '$."Counterpart-Area".value') = 'World', false)
    OR (json_type(dimensions_json, '$."Counterpart-Area"') = 'VARCHAR'
        AND json_extract_string(dimensions_json, '$."Counterpart-Area"') = 'World'))
  ELSE false END"""

FILTER_SCOPE = f"""WITH {RUN_CTES}
SELECT source_id, indicator_code, country_code, year, value, dimensions_json, is_missing, run_id FROM facts
WHERE country_code IN (SELECT country_code FROM cdim)
  AND (source_id, indicator_code) IN (SELECT (coalesce(source_id, 2), code) FROM indicator_registry WHERE enabled)
  AND year BETWEEN 2000 AND 2020 AND dimensions_json = '{{}}'"""

COMPLETE_GRID = f"""WITH {ACTIVE},
facts AS (SELECT * FROM panel_facts WHERE run_id = (SELECT run_id FROM active)),
span AS (SELECT min(year) AS lo, max(year) AS hi FROM facts),
grid AS (SELECT c.country_code, CAST(y.year AS INTEGER) AS year FROM (SELECT DISTINCT country_code FROM facts) c
         CROSS JOIN (SELECT unnest(range((SELECT lo FROM span), (SELECT hi FROM span) + 1)) AS year) y),
obs AS (SELECT country_code, year, count(DISTINCT (source_id, indicator_code, dimensions_json)) AS n FROM facts
        WHERE year IS NOT NULL GROUP BY ALL)
SELECT g.country_code, g.year, coalesce(o.n, 0) AS observed, coalesce(o.n, 0) = 0 AS padded
FROM grid g LEFT JOIN obs o USING (country_code, year)"""

READ_SOURCE_CATALOG = f"""
SELECT source_id, concept_id, {_slug('concept_id', '-')} AS concept_key, m.id AS member_id, m.value AS member_value
FROM (SELECT source_id, concept_id, unnest(CASE WHEN len(variable) > 0 THEN variable ELSE [NULL] END) AS m FROM source_concepts)"""

REFERENCE_QUERIES.update({
    "align_pairs": ALIGN_PAIRS,
    "pearson_correlation": PEARSON_CORRELATION,
    "spearman_correlation": SPEARMAN_CORRELATION,
    "correlation_matrix": CORRELATION_MATRIX,
    "comparison_summary": COMPARISON_SUMMARY,
    "comparison_report": COMPARISON_REPORT,
    "snapshot_latest": SNAPSHOT_LATEST,
    "snapshot_common_year": SNAPSHOT_COMMON_YEAR,
    "data_quality_scope": DATA_QUALITY_SCOPE,
    "lookup_countries": LOOKUP_COUNTRIES,
    "search_countries": SEARCH_COUNTRIES,
    "search_indicators": SEARCH_INDICATORS,
    "complete_grid": COMPLETE_GRID,
})

# --- cube records and the stacked fact -----------------------------------------
def _concept_key(x: str) -> str:
    return _slug(_strip(x), "-")


CUBE_SELECT = f"""
  WITH recs AS (SELECT row_number() OVER () AS rid, * FROM cube_obs),
  entries AS (
    SELECT rid, pos, {_concept_key('e.concept')} AS k, {_clean('e.concept')} AS concept,
           {_clean('e.id')} AS id, {_clean('e.value')} AS val
    FROM (SELECT rid, unnest(variable) AS e, generate_subscripts(variable, 1) AS pos FROM recs)
  ),
  core AS (
    SELECT rid,
           arg_max(id, pos) FILTER (WHERE k = 'country') AS country_id, arg_max(val, pos) FILTER (WHERE k = 'country') AS country_val,
           arg_max(id, pos) FILTER (WHERE k = 'series') AS series_id, arg_max(val, pos) FILTER (WHERE k = 'series') AS series_val,
           arg_max(id, pos) FILTER (WHERE k = 'time') AS time_id, arg_max(val, pos) FILTER (WHERE k = 'time') AS time_val
    FROM entries GROUP BY rid
  ),
  extra AS (
    SELECT rid, concept, arg_max(id, pos) AS id, arg_max(val, pos) AS val
    FROM entries WHERE k NOT IN ('country', 'series', 'time') GROUP BY rid, concept
  ),
  dims AS (
    SELECT rid, '{{' || string_agg(to_json(concept)::VARCHAR || ':{{"id":' || to_json(id)::VARCHAR || ',"value":' || to_json(val)::VARCHAR || '}}', ','
                                   ORDER BY concept COLLATE "C") || '}}' AS dimensions_json, count(*) AS n
    FROM extra GROUP BY rid
  )
  SELECT r.source_id, upper(coalesce(c.series_id, '')) AS indicator_code, coalesce(c.series_val, '') AS indicator_name,
         upper(coalesce(c.country_id, '')) AS country_code, coalesce(c.country_val, '') AS country_name,
         coalesce(
           CASE WHEN regexp_full_match(upper(c.time_val), 'YR[0-9]+') THEN TRY_CAST(substr(upper(c.time_val), 3) AS INTEGER)
                WHEN regexp_full_match(c.time_val, '[0-9]{{4}}') THEN CAST(c.time_val AS INTEGER) END,
           CASE WHEN regexp_full_match(upper(c.time_id), 'YR[0-9]+') THEN TRY_CAST(substr(upper(c.time_id), 3) AS INTEGER)
                WHEN regexp_full_match(c.time_id, '[0-9]{{4}}') THEN CAST(c.time_id AS INTEGER) END) AS year,
         {_finite('r.value')} AS value, coalesce(d.dimensions_json, '{{}}') AS dimensions_json,
         CAST(coalesce(d.n, 0) AS INTEGER) AS dimension_count, {_finite('r.value')} IS NULL AS is_missing, r.run_id
  FROM recs r LEFT JOIN core c USING (rid) LEFT JOIN dims d USING (rid)"""

NORMALIZE_CUBE_OBSERVATIONS = CUBE_SELECT

FLAT_CORE = f"""
  SELECT 2 AS source_id, upper({_clean('indicator.id')}) AS indicator_code, upper({_clean('countryiso3code')}) AS country_code,
         {_whole('date')} AS year, {_finite('value')} AS value, '{{}}' AS dimensions_json, 0 AS dimension_count,
         {_blank_null('unit')} AS source_unit, {_clean('obs_status')} AS observation_status,
         {_int_text('decimal')} AS decimal_scale, {_finite('value')} IS NULL AS is_missing, run_id
  FROM flat_obs"""

UNION_SOURCES = f"""{FLAT_CORE}
UNION ALL
SELECT source_id, indicator_code, country_code, year, value, dimensions_json, dimension_count, NULL, '', NULL, is_missing, run_id
FROM ({CUBE_SELECT})"""

ENRICH_OBSERVATIONS = f"""WITH {ACTIVE},
obs AS (SELECT * FROM ({FLAT_CORE}) o WHERE run_id = (SELECT run_id FROM active)),
ind AS (SELECT DISTINCT * EXCLUDE (run_id, indicator_name, source_unit, source_name)
        FROM ({_registered(INDICATOR_SELECT)}) i WHERE run_id = (SELECT run_id FROM active))
SELECT o.source_id, o.indicator_code, o.country_code, o.year, o.value, i.alias AS indicator_alias,
       i.name_ru AS indicator_name_ru, i.category AS indicator_category, i.category_source, i.role AS indicator_role,
       i.unit, i.display_unit, i.unit_source, i.is_registered
FROM obs o LEFT JOIN ind i ON i.source_id = o.source_id AND i.indicator_code = o.indicator_code"""

# --- marts ----------------------------------------------------------------------
DERIVE_METRICS = f"""WITH {ACTIVE},
x AS (SELECT country_code, year, value FROM panel_facts WHERE run_id = (SELECT run_id FROM active)
      AND source_id = 2 AND indicator_code = 'NV.OUT.TOTL.KN' AND dimensions_json = '{{}}'),
d AS (SELECT *, round_even(value * (1 - 4 / 100), 0) AS net_output FROM x)
SELECT country_code, year, value, net_output,
       value - (-3) * floor(value / -3) AS mod_neg3,
       CAST(NULL AS DOUBLE) AS per_zero,
       CASE WHEN value <> 0 THEN net_output / value END AS net_share
FROM d"""

_BACKFILL_CTES = f"""{RUN_CTES},
bf AS (
  SELECT f.source_id, f.indicator_code, f.country_code, f.year, f.dimensions_json, f.value,
         CASE WHEN {_strip('f.indicator_name')} = '' OR f.indicator_name IS NULL THEN i.indicator_name ELSE f.indicator_name END AS indicator_name,
         CASE WHEN {_strip('f.source_unit')} = '' OR f.source_unit IS NULL THEN i.source_unit ELSE f.source_unit END AS source_unit,
         CASE WHEN {_strip('f.unit')} = '' OR f.unit IS NULL THEN i.unit ELSE f.unit END AS unit,
         CASE WHEN {_strip('f.display_unit')} = '' OR f.display_unit IS NULL THEN i.display_unit ELSE f.display_unit END AS display_unit,
         CASE WHEN {_strip('f.unit_source')} = '' OR f.unit_source IS NULL THEN i.unit_source ELSE f.unit_source END AS unit_source,
         coalesce(f.is_registered, i.is_registered) AS is_registered,
         i.alias, i.category, i.role, i.source_name
  FROM (SELECT DISTINCT * FROM facts) f
  LEFT JOIN (SELECT DISTINCT * EXCLUDE (run_id) FROM ({_registered(INDICATOR_SELECT)}) x
             WHERE run_id = (SELECT run_id FROM active)) i
    ON i.source_id = f.source_id AND i.indicator_code = f.indicator_code
)"""

BACKFILL_SEMANTICS = f"""WITH {_BACKFILL_CTES}
SELECT * FROM bf"""

_CATALOG_CTES = f"""{_BACKFILL_CTES},
cat0 AS (
  SELECT source_id || ':' || indicator_code AS metric_key, source_id, indicator_code, dimensions_json AS dimension_signature,
         min(alias) FILTER (WHERE {_strip('alias')} <> '') AS alias
  FROM bf GROUP BY ALL
), axes AS (
  SELECT metric_key, dimension_signature, k, json_extract(dimension_signature, '$."' || k || '"') AS member
  FROM (SELECT metric_key, dimension_signature, unnest(json_keys(dimension_signature)) AS k FROM cat0)
), parts AS (
  SELECT metric_key, dimension_signature,
         string_agg({_slug('k')} || '_' || {_slug(
             "CASE WHEN json_type(member) = 'OBJECT' THEN coalesce(nullif(" + _strip("json_extract_string(member, '$.id')") + ", ''), nullif(" + _strip("json_extract_string(member, '$.value')") + ", ''), 'unknown') ELSE json_extract_string(member, '$') END"
         )}, '__' ORDER BY k COLLATE "C") AS suffix
  FROM axes GROUP BY ALL
), cand AS (
  SELECT c.*, CASE WHEN regexp_full_match({_strip('c.alias')}, '[a-z][a-z0-9_]*') THEN {_strip('c.alias')}
                   ELSE 's' || c.source_id || '_' || coalesce(nullif({_slug('c.indicator_code')}, ''), 'metric') END
              || CASE WHEN p.suffix IS NOT NULL THEN '__' || p.suffix ELSE '' END AS candidate
  FROM cat0 c LEFT JOIN parts p USING (metric_key, dimension_signature)
), cat AS (
  SELECT metric_key, source_id, indicator_code, dimension_signature, alias,
         CASE WHEN row_number() OVER (PARTITION BY candidate ORDER BY source_id, indicator_code COLLATE "C", dimension_signature COLLATE "C") = 1
              THEN candidate ELSE candidate || '__' || left(sha1(metric_key || '|' || dimension_signature), 8) END AS wide_column
  FROM cand
)"""

METRIC_CATALOG = f"""WITH {_CATALOG_CTES}
SELECT * FROM cat"""

LONG_MART = f"""WITH {_CATALOG_CTES}
SELECT f.country_code, c.country_name, c.region_name, c.income_level_name, c.latitude, c.longitude, f.year, f.source_id,
       f.indicator_code, f.dimensions_json, k.wide_column, f.value, f.is_missing
FROM (SELECT DISTINCT * FROM facts) f
LEFT JOIN cat k ON k.source_id = f.source_id AND k.indicator_code = f.indicator_code AND k.dimension_signature = f.dimensions_json
LEFT JOIN (SELECT DISTINCT country_code, country_name, region_name, income_level_name, latitude, longitude FROM cdim) c
  ON c.country_code = f.country_code"""

MART_CONFLICTS = f"""WITH {_CATALOG_CTES}
SELECT 'duplicate_cell' AS kind, f.country_code, f.year, k.wide_column, CAST(NULL AS VARCHAR) AS metric_key, count(*) AS rows
FROM facts f
LEFT JOIN cat k ON k.source_id = f.source_id AND k.indicator_code = f.indicator_code AND k.dimension_signature = f.dimensions_json
GROUP BY f.country_code, f.year, k.wide_column HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_country', country_code, NULL, NULL, NULL, count(*) FROM cdim GROUP BY country_code HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_indicator', NULL, NULL, NULL, source_id || ':' || indicator_code, count(*) FROM idim
GROUP BY source_id, indicator_code HAVING count(*) > 1"""

MART_MANIFEST = f"""WITH {_CATALOG_CTES},
lm AS (SELECT DISTINCT * FROM facts),
grid AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT country_code FROM facts) c
  CROSS JOIN (SELECT unnest(range((SELECT min(year) FROM facts), (SELECT max(year) FROM facts) + 1)) AS y)
)
SELECT (SELECT count(*) FROM lm) AS long_rows, (SELECT count(*) FROM cat) AS catalog_rows, (SELECT n FROM grid) AS wide_rows,
       (SELECT count(DISTINCT country_code) FROM lm) AS countries, (SELECT CAST(min(year) AS INTEGER) FROM lm) AS min_year,
       (SELECT CAST(max(year) AS INTEGER) FROM lm) AS max_year,
       (SELECT count(*) FROM (SELECT DISTINCT source_id, indicator_code FROM lm)) AS metric_keys,
       (SELECT count(DISTINCT wide_column) FROM cat) AS wide_columns,
       (SELECT count(*) FILTER (WHERE value IS NULL) FROM lm) AS missing_values,
       (SELECT count(value) FROM lm) AS value_rows,
       (SELECT count(*) FILTER (WHERE value IS NULL) FROM lm) / (SELECT count(*) FROM lm) AS missing_ratio,
       true AS complete_grid, 0 AS configured_column_aliases, 0 AS configured_country_labels"""

READ_SILVER_RUN = f"""WITH {ACTIVE}
SELECT * FROM panel_facts WHERE run_id = (SELECT run_id FROM active)"""

LAND_RAW_RECORDS = """
SELECT dataset, run_id, CAST(min(fetched_at) AS DATE) AS load_date, min(fetched_at) AS fetched_at, count(*) AS record_count
FROM (SELECT 'observations' AS dataset, run_id, fetched_at FROM flat_obs
      UNION ALL SELECT 'cube_observations', run_id, fetched_at FROM cube_obs
      UNION ALL SELECT 'countries', run_id, fetched_at FROM geo_units
      UNION ALL SELECT 'indicators', run_id, fetched_at FROM indicator_meta)
GROUP BY dataset, run_id"""

PUBLISH_RUN = """WITH p AS (
  SELECT run_id FROM load_runs WHERE status = 'failed' ORDER BY loaded_at DESC, run_id DESC LIMIT 1
)
SELECT (SELECT run_id FROM p) AS run_id,
       (SELECT max(loaded_at) FROM panel_facts WHERE run_id = (SELECT run_id FROM p)) AS loaded_at,
       (SELECT count(*) FROM geo_units WHERE run_id = (SELECT run_id FROM p)) AS countries,
       (SELECT count(*) FROM indicator_meta WHERE run_id = (SELECT run_id FROM p)) AS indicators,
       (SELECT count(*) FROM panel_facts WHERE run_id = (SELECT run_id FROM p)) AS observations,
       'loaded' AS status"""

RELOAD_RUN_AFTER_STOP = """WITH p AS (
  SELECT run_id FROM load_runs WHERE status = 'failed' ORDER BY loaded_at DESC, run_id DESC LIMIT 1
)
SELECT f.run_id, count(*) AS fact_rows,
       f.run_id = (SELECT run_id FROM p) OR f.run_id IN (SELECT run_id FROM load_runs WHERE status = 'loaded') AS loaded
FROM panel_facts f GROUP BY f.run_id"""

REFERENCE_QUERIES.update({
    "normalize_cube_observations": NORMALIZE_CUBE_OBSERVATIONS,
    "union_sources": UNION_SOURCES,
    "enrich_observations": ENRICH_OBSERVATIONS,
    "derive_metrics": DERIVE_METRICS,
    "backfill_semantics": BACKFILL_SEMANTICS,
    "metric_catalog": METRIC_CATALOG,
    "long_mart": LONG_MART,
    "mart_conflicts": MART_CONFLICTS,
    "mart_manifest": MART_MANIFEST,
})

# --- ingest and the quality gate of the active run -------------------------------
RUN_OBS = f"""obs AS (
  SELECT * FROM (
    SELECT source_id, indicator_code, country_code, year, value, dimensions_json, dimension_count, is_missing, run_id FROM ({FLAT_CORE})
    UNION ALL
    SELECT source_id, indicator_code, country_code, year, value, dimensions_json, dimension_count, is_missing, run_id FROM ({CUBE_SELECT})
  ) u WHERE run_id = (SELECT run_id FROM active)
)"""

INGEST_RUN = f"""WITH {ACTIVE}, {RUN_OBS}
SELECT * FROM obs"""

GATE_CTES = f"""{ACTIVE}, {RUN_OBS},
baseline AS (SELECT run_id FROM load_runs WHERE status = 'loaded' ORDER BY loaded_at ASC, run_id ASC LIMIT 1),
countries AS (SELECT * FROM ({COUNTRY_SELECT}) c WHERE run_id = (SELECT run_id FROM active)),
indicators AS (SELECT * FROM ({_registered(INDICATOR_SELECT)}) i WHERE run_id = (SELECT run_id FROM active)),
scope_c AS (SELECT DISTINCT country_code FROM ({COUNTRY_SELECT}) c
            WHERE run_id = (SELECT run_id FROM baseline) AND NOT coalesce(is_aggregate, false)),
scope_i AS (SELECT DISTINCT coalesce(source_id, 2) AS source_id, upper({_strip('code')}) AS indicator_code
            FROM indicator_registry WHERE enabled)"""


def _check(name: str, affected: str, bad: str, message: str) -> str:
    return (
        f"SELECT '{name}' AS name, CASE WHEN ({affected}) > 0 THEN '{bad}' ELSE 'passed' END AS status, "
        f"CAST(coalesce({affected}, 0) AS BIGINT) AS affected_rows, '{message}: ' || CAST(coalesce({affected}, 0) AS VARCHAR) AS message"
    )


_RULES = {
    "countries.nonempty": ("CASE WHEN (SELECT count(*) FROM countries) = 0 THEN 1 ELSE 0 END", "failed", "datasets without rows"),
    "countries.required_columns": ("0", "failed", "missing required columns "),
    "countries.unique_key": (
        "(SELECT sum(n) FROM (SELECT count(*) AS n FROM countries GROUP BY country_code HAVING count(*) > 1))",
        "failed", "rows in duplicated key groups"),
    "countries.scope_present": (
        "(SELECT count(*) FROM scope_c WHERE country_code NOT IN (SELECT country_code FROM countries))",
        "failed", "expected keys absent"),
    "countries.no_aggregates": ("(SELECT count(*) FILTER (WHERE is_aggregate) FROM countries)", "failed", "aggregate entities"),
    "indicators.nonempty": ("CASE WHEN (SELECT count(*) FROM indicators) = 0 THEN 1 ELSE 0 END", "failed", "datasets without rows"),
    "indicators.required_columns": ("0", "failed", "missing required columns "),
    "indicators.unique_key": (
        "(SELECT sum(n) FROM (SELECT count(*) AS n FROM indicators GROUP BY source_id, indicator_code HAVING count(*) > 1))",
        "failed", "rows in duplicated key groups"),
    "indicators.scope_present": (
        "(SELECT count(*) FROM scope_i s WHERE NOT EXISTS (SELECT 1 FROM indicators i WHERE i.source_id = s.source_id "
        "AND i.indicator_code = s.indicator_code))",
        "failed", "expected keys absent"),
    "indicators.selected_units": (
        "(SELECT count(DISTINCT (i.source_id, i.indicator_code)) FROM indicators i JOIN scope_i s USING (source_id, indicator_code) "
        f"WHERE coalesce({_strip('i.unit')}, '') = '')",
        "warning", "selected indicators without unit"),
    "indicators.selected_categories": (
        "(SELECT count(DISTINCT (i.source_id, i.indicator_code)) FROM indicators i JOIN scope_i s USING (source_id, indicator_code) "
        f"WHERE coalesce({_strip('i.category')}, '') = '' OR lower(i.category) = 'uncategorized')",
        "warning", "selected indicators without category"),
    "observations.nonempty": ("CASE WHEN (SELECT count(*) FROM obs) = 0 THEN 1 ELSE 0 END", "failed", "datasets without rows"),
    "observations.required_columns": ("0", "failed", "missing required columns "),
    "observations.unique_key": (
        "(SELECT sum(n) FROM (SELECT count(*) AS n FROM obs GROUP BY source_id, indicator_code, country_code, year, "
        "dimensions_json HAVING count(*) > 1))",
        "failed", "rows in duplicated key groups"),
    "observations.country_scope": (
        "(SELECT count(DISTINCT country_code) FROM obs WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM scope_c))",
        "failed", "countries outside scope"),
    "observations.indicator_scope": (
        "(SELECT count(*) FROM (SELECT DISTINCT source_id, indicator_code FROM obs WHERE source_id IS NOT NULL AND indicator_code IS NOT NULL) o "
        "WHERE NOT EXISTS (SELECT 1 FROM scope_i s WHERE s.source_id = o.source_id AND s.indicator_code = o.indicator_code))",
        "failed", "indicators outside scope"),
    "observations.year_range": (
        "(SELECT count(*) FILTER (WHERE year IS NULL OR year < 1990 OR year > 2024) FROM obs)", "failed", "rows outside 1990-2024"),
    "observations.value_completeness": ("(SELECT count(*) FILTER (WHERE value IS NULL) FROM obs)", "warning", "rows with missing value"),
    "observations.key_coverage": (
        "greatest((SELECT count(*) FROM scope_c) * (SELECT count(*) FROM scope_i) * 35 - "
        "(SELECT count(*) FROM (SELECT DISTINCT source_id, country_code, indicator_code, year FROM obs)), 0)",
        "warning", "expected keys without a row"),
}


def _rule_rows_sql(names) -> str:
    return "\nUNION ALL\n".join(_check(n, *_RULES[n]) for n in names)


def _gate_query(names) -> str:
    return f"WITH {GATE_CTES}\n{_rule_rows_sql(names)}"


CHECK_SHAPE = _gate_query(["countries.nonempty", "countries.required_columns", "indicators.nonempty",
                           "indicators.required_columns", "observations.nonempty", "observations.required_columns"])
CHECK_UNIQUE_KEY = _gate_query(["countries.unique_key", "indicators.unique_key", "observations.unique_key"])
CHECK_SCOPE_PRESENT = _gate_query(["countries.scope_present", "indicators.scope_present"])
CHECK_NO_AGGREGATES = _gate_query(["countries.no_aggregates"])
CHECK_SEMANTICS = _gate_query(["indicators.selected_units", "indicators.selected_categories"])
CHECK_ALLOWED_SCOPE = _gate_query(["observations.country_scope", "observations.indicator_scope"])
CHECK_YEAR_RANGE = _gate_query(["observations.year_range"])
CHECK_COMPLETENESS = _gate_query(["observations.value_completeness"])
CHECK_KEY_COVERAGE = _gate_query(["observations.key_coverage"])
QUALITY_REPORT = f"""WITH {GATE_CTES},
report AS ({_rule_rows_sql(list(_RULES))}),
totals AS (
  SELECT count(*) FILTER (WHERE status = 'passed') AS passed_total, count(*) FILTER (WHERE status = 'warning') AS warning_total,
         count(*) FILTER (WHERE status = 'failed') AS failed_total FROM report
)
SELECT report.*, passed_total, warning_total, failed_total, failed_total > 0 AS blocked FROM report CROSS JOIN totals"""

REFERENCE_QUERIES.update({
})

# --- selector resolution, availability and slice choice ---------------------------
RESOLVE_MART_SELECTORS = f"""WITH {ACTIVE},
facts AS (SELECT * FROM panel_facts WHERE run_id = (SELECT run_id FROM active)),
sel AS (SELECT DISTINCT selector FROM (SELECT alias AS selector FROM indicator_registry UNION ALL SELECT code FROM indicator_registry) s
        WHERE selector IS NOT NULL),
m AS (SELECT DISTINCT source_id, indicator_code, indicator_alias, dimensions_json FROM facts),
hits AS (
  SELECT s.selector, m.source_id, m.indicator_code, m.dimensions_json, 1 AS r FROM sel s JOIN m
    ON regexp_full_match(s.selector, '([0-9]+):(.*)')
   AND TRY_CAST(regexp_extract(s.selector, '^([0-9]+):(.*)$', 1) AS INTEGER) = m.source_id
   AND regexp_extract(s.selector, '^([0-9]+):(.*)$', 2) = m.indicator_code
  UNION ALL SELECT s.selector, m.source_id, m.indicator_code, m.dimensions_json, 2 FROM sel s JOIN m ON s.selector = m.indicator_alias
  UNION ALL SELECT s.selector, m.source_id, m.indicator_code, m.dimensions_json, 3 FROM sel s JOIN m ON s.selector = m.indicator_code
), best AS (SELECT selector, min(r) AS r FROM hits GROUP BY selector),
kept AS (SELECT DISTINCT h.selector, h.source_id, h.indicator_code, h.dimensions_json FROM hits h JOIN best b USING (selector, r)),
ns AS (SELECT selector, count(DISTINCT source_id) AS n FROM kept GROUP BY selector)
SELECT k.selector, k.source_id, k.indicator_code, k.dimensions_json,
       CASE WHEN ns.n > 1 THEN 'multiple_sources' END AS error
FROM kept k JOIN ns USING (selector)
UNION ALL
SELECT selector, NULL, NULL, NULL, 'unknown' FROM sel WHERE selector NOT IN (SELECT selector FROM best)"""

RESOLVE_REGISTRY_SELECTORS = f"""WITH
sel AS (
  SELECT DISTINCT selector FROM (
    SELECT {_strip('alias')} AS selector FROM indicator_registry
    UNION ALL SELECT {_strip('id')} FROM indicator_meta) s
  WHERE selector IS NOT NULL AND selector <> ''
), reg AS (
  SELECT coalesce(source_id, 2) AS src, upper({_strip('code')}) AS code_u, lower({_strip('alias')}) AS alias_l FROM indicator_registry
), by_alias AS (SELECT alias_l, min((src, code_u)) AS a FROM reg WHERE alias_l <> '' GROUP BY alias_l),
by_code AS (SELECT code_u, count(DISTINCT src) AS n_src, min(src) AS r_src FROM reg GROUP BY code_u),
j AS (
  SELECT s.selector, a.a, c.n_src, c.r_src,
         regexp_full_match(s.selector, '([0-9]+):(.*)')
           AND TRY_CAST(regexp_extract(s.selector, '^([0-9]+):(.*)$', 1) AS BIGINT) > 0 AS q,
         TRY_CAST(regexp_extract(s.selector, '^([0-9]+):(.*)$', 1) AS INTEGER) AS q_src,
         upper({_strip("regexp_extract(s.selector, '^([0-9]+):(.*)$', 2)")}) AS q_code
  FROM sel s LEFT JOIN by_alias a ON lower(s.selector) = a.alias_l LEFT JOIN by_code c ON upper(s.selector) = c.code_u
), r AS (
  SELECT selector,
         CASE WHEN a IS NOT NULL THEN 'alias' WHEN q THEN 'qualified' WHEN n_src = 1 THEN 'registered'
              WHEN n_src > 1 THEN 'multiple_sources' ELSE 'default' END AS resolution,
         CASE WHEN a IS NOT NULL THEN a[1] WHEN q THEN q_src WHEN n_src = 1 THEN r_src WHEN n_src IS NULL THEN 2 END AS src,
         CASE WHEN a IS NOT NULL THEN a[2] WHEN q THEN q_code WHEN n_src = 1 THEN upper(selector)
              WHEN n_src IS NULL THEN upper(selector) END AS code
  FROM j
), e AS (
  SELECT selector, resolution, src, code,
         CASE WHEN resolution = 'multiple_sources' THEN 'multiple_sources'
              WHEN code IS NULL OR code = '' OR regexp_matches(code, '[;/ :]') THEN 'invalid_code' END AS error
  FROM r
), o AS (
  SELECT selector, CASE WHEN error IS NULL THEN src END AS source_id, CASE WHEN error IS NULL THEN code END AS indicator_code,
         CASE WHEN resolution = 'multiple_sources' THEN NULL ELSE resolution END AS resolution, error
  FROM e
)
SELECT o.*, coalesce((SELECT count(*) FROM o o2 WHERE o2.error IS NULL AND o2.source_id = o.source_id
                      AND o2.indicator_code = o.indicator_code) > 1, false) AS duplicate
FROM o"""

CHECK_AVAILABILITY = f"""WITH {ACTIVE}, {RUN_OBS},
known AS (SELECT country_code, bool_or(NOT coalesce(is_aggregate, false)) AS any_real FROM ({COUNTRY_SELECT}) c
          WHERE run_id = (SELECT run_id FROM active) GROUP BY country_code),
req_c AS (SELECT DISTINCT source_id, country_code AS code FROM obs),
req_i AS (SELECT DISTINCT source_id, indicator_code AS code FROM obs),
axes AS (SELECT * FROM source_concepts WHERE {_concept_key('concept_id')} = 'country'),
members AS (SELECT DISTINCT source_id, m.id AS code FROM (SELECT source_id, unnest(variable) AS m FROM axes) WHERE m.id IS NOT NULL),
inds AS (SELECT DISTINCT source_id, indicator_code AS code FROM ({INDICATOR_SELECT}) i WHERE run_id = (SELECT run_id FROM active))
SELECT 'unknown_country' AS kind, r.source_id, r.code FROM req_c r LEFT JOIN known k ON k.country_code = r.code WHERE k.country_code IS NULL
UNION ALL
SELECT 'aggregate_country', r.source_id, r.code FROM req_c r JOIN known k ON k.country_code = r.code WHERE NOT k.any_real
UNION ALL
SELECT 'country_not_in_source', r.source_id, r.code FROM req_c r
WHERE r.source_id IN (SELECT source_id FROM axes) AND NOT EXISTS (SELECT 1 FROM members m WHERE m.source_id = r.source_id AND m.code = r.code)
UNION ALL
SELECT 'indicator_not_in_source', r.source_id, r.code FROM req_i r
WHERE NOT EXISTS (SELECT 1 FROM inds i WHERE i.source_id = r.source_id AND i.code = r.code)"""

CORRELATION_REPORT = f"""WITH {CLEAN_CTES},
reg AS (SELECT * FROM indicator_registry WHERE enabled),
xr AS (SELECT DISTINCT alias AS request FROM reg WHERE role = 'target' LIMIT 1),
yr AS (SELECT DISTINCT alias AS request FROM reg WHERE role <> 'target'),
m AS (SELECT DISTINCT source_id, indicator_code, indicator_alias, dimensions_json FROM facts),
req AS (SELECT request FROM xr UNION SELECT request FROM yr),
cand AS (
  SELECT DISTINCT r.request, m.source_id, m.indicator_code, m.dimensions_json FROM req r JOIN m ON
    CASE WHEN regexp_full_match(r.request, '[0-9]+:.+')
         THEN TRY_CAST(split_part(r.request, ':', 1) AS INTEGER) = m.source_id
              AND substr(r.request, strpos(r.request, ':') + 1) = m.indicator_code
         ELSE r.request = m.indicator_alias OR r.request = m.indicator_code END
), s AS (
  SELECT request, count(*) AS n, count(DISTINCT source_id) FILTER (WHERE dimensions_json = '{{}}') AS nsrc,
         min((dimensions_json, source_id, indicator_code)) FILTER (WHERE dimensions_json = '{{}}') AS best
  FROM cand GROUP BY request
), res AS (
  SELECT r.request, s.best,
         CASE WHEN s.n IS NULL THEN 'metric_not_found' WHEN s.best IS NULL THEN 'dimension_required'
              WHEN s.nsrc > 1 THEN 'ambiguous_metric' END AS error
  FROM req r LEFT JOIN s USING (request)
), pairs AS (
  SELECT y.request AS y_request, x.best AS xb, yb.best AS ybest,
         coalesce(x.error, yb.error, CASE WHEN x.best = yb.best THEN 'same_metric' END) AS error
  FROM yr y CROSS JOIN (SELECT * FROM res WHERE request = (SELECT request FROM xr)) x JOIN res yb ON yb.request = y.request
), stats AS (
  SELECT p.y_request,
         (SELECT count(*) FROM pts a WHERE a.source_id = p.xb[2] AND a.indicator_code = p.xb[3] AND a.dimensions_json = p.xb[1]) AS nx,
         (SELECT count(*) FROM pts b WHERE b.source_id = p.ybest[2] AND b.indicator_code = p.ybest[3] AND b.dimensions_json = p.ybest[1]) AS ny
  FROM pairs p WHERE p.error IS NULL
), j AS (
  SELECT p.y_request, a.value AS xv, b.value AS yv FROM pairs p
  JOIN pts a ON a.source_id = p.xb[2] AND a.indicator_code = p.xb[3] AND a.dimensions_json = p.xb[1]
  JOIN pts b ON b.source_id = p.ybest[2] AND b.indicator_code = p.ybest[3] AND b.dimensions_json = p.ybest[1]
           AND b.country_code = a.country_code AND b.year IS NOT DISTINCT FROM a.year
  WHERE p.error IS NULL
), agg AS (
  SELECT y_request, count(*) AS shared, count(*) FILTER (WHERE xv IS NOT NULL AND yv IS NOT NULL) AS sample,
         covar_pop(xv, yv) FILTER (WHERE xv IS NOT NULL AND yv IS NOT NULL) AS cov,
         var_pop(xv) FILTER (WHERE xv IS NOT NULL AND yv IS NOT NULL) AS vx,
         var_pop(yv) FILTER (WHERE xv IS NOT NULL AND yv IS NOT NULL) AS vy
  FROM j GROUP BY y_request
)
SELECT p.y_request,
       CASE WHEN p.error IS NULL THEN p.xb[2] || ':' || p.xb[3] || ':' || p.xb[1] END AS x_metric,
       CASE WHEN p.error IS NULL THEN p.ybest[2] || ':' || p.ybest[3] || ':' || p.ybest[1] END AS y_metric,
       p.error,
       CASE WHEN p.error IS NULL THEN coalesce(a.sample, 0) END AS sample,
       CASE WHEN p.error IS NULL THEN s.nx + s.ny - coalesce(a.shared, 0) - coalesce(a.sample, 0) END AS dropped_pairs,
       CASE WHEN p.error IS NULL THEN {_pearson('a.sample', 'a.cov', 'a.vx', 'a.vy')} END AS coefficient
FROM pairs p LEFT JOIN stats s USING (y_request) LEFT JOIN agg a USING (y_request)"""

REFERENCE_QUERIES.update({
    "correlation_report": CORRELATION_REPORT,
})

# --- landed pages ----------------------------------------------------------------------
_PAGE = """
  SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM landed_pages"""
_IS_ERROR = "coalesce(CASE WHEN json_type(jb) = 'ARRAY' THEN json_extract(jb, '$[0].message') IS NOT NULL END, false)"
_META = "CASE WHEN json_type(jb) = 'ARRAY' THEN json_extract(jb, '$[0]') ELSE json(jb) END"


def _whole_text(field: str, positive: bool = False) -> str:
    t = f"json_extract_string(meta, '$.{field}')"
    cond = f"coalesce(regexp_full_match({t}, '[0-9]+'), false)"
    if positive:
        cond += f" AND coalesce(TRY_CAST({t} AS BIGINT) > 0, false)"
    return f"({cond})"


AUDIT_PAGES = f"""WITH p AS ({_PAGE}),
q AS (
  SELECT request_id, page_no, jb IS NULL AS bad_json, jb IS NOT NULL AND {_IS_ERROR} AS err,
         jb IS NOT NULL AND NOT {_IS_ERROR} AS valid, CASE WHEN jb IS NOT NULL THEN {_META} END AS meta
  FROM p
), r AS (
  SELECT request_id, page_no, bad_json, err,
         valid AND NOT ({_whole_text('page')} AND {_whole_text('pages')} AND {_whole_text('total')} AND {_whole_text('per_page', True)}) AS bad_meta,
         CASE WHEN valid AND regexp_full_match(json_extract_string(meta, '$.pages'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(meta, '$.pages') AS INTEGER) END AS declared
  FROM q
), pg AS (
  SELECT request_id, page_no, count(*) AS n, count(*) FILTER (WHERE bad_json) AS bj, count(*) FILTER (WHERE err) AS er,
         count(*) FILTER (WHERE bad_meta) AS bm, max(declared) AS dmax, min(declared) AS dmin
  FROM r GROUP BY ALL
)
SELECT request_id, sum(n) AS pages_landed, sum(bj) AS invalid_json, sum(er) AS api_errors, sum(bm) AS bad_metadata,
       CAST(max(dmax) AS INTEGER) AS declared_pages, coalesce(min(dmin) <> max(dmax), false) AS page_count_changed,
       CASE WHEN max(dmax) >= 1 THEN list_sort(list_filter(range(1, max(dmax) + 1), lambda k: NOT list_contains(list(page_no), k)))
            ELSE [] END AS missing_pages,
       coalesce(list_sort(list(page_no) FILTER (WHERE n > 1)), []) AS repeated_pages
FROM pg GROUP BY request_id"""

READ_PAGED_RECORDS = f"""WITH p AS ({_PAGE} WHERE dataset = 'country'),
v AS (SELECT request_id, page_no, CASE WHEN jb IS NOT NULL AND NOT {_IS_ERROR} THEN json_extract(jb, '$[1]') END AS recs FROM p)
SELECT request_id, page_no, r.id, r.iso2Code, r.name, r.capitalCity, r.longitude, r.latitude, r.region, r.incomeLevel
FROM (
  SELECT request_id, page_no,
         unnest(from_json(recs, '[{{"id":"VARCHAR","iso2Code":"VARCHAR","name":"VARCHAR","capitalCity":"VARCHAR","longitude":"VARCHAR","latitude":"VARCHAR","region":{{"id":"VARCHAR","value":"VARCHAR"}},"incomeLevel":{{"id":"VARCHAR","value":"VARCHAR"}}}}]')) AS r
  FROM v WHERE json_type(recs) = 'ARRAY'
)"""

READ_CUBE_RECORDS = f"""WITH p AS ({_PAGE} WHERE dataset = 'cube'),
s AS (
  SELECT request_id, page_no,
         CASE WHEN json_type(jb) = 'OBJECT' THEN
           CASE json_type(jb, '$.source') WHEN 'ARRAY' THEN from_json(json_extract(jb, '$.source'), '["JSON"]')
                                          WHEN 'OBJECT' THEN [json_extract(jb, '$.source')] END END AS srcs
  FROM p
), e AS (
  SELECT request_id, page_no, list_filter(srcs, lambda x: json_extract_string(x, '$.id') = '6')[1] AS entry FROM s
)
SELECT request_id, page_no, d.variable, d.value FROM (
  SELECT request_id, page_no,
         unnest(from_json(json_extract(entry, '$.data'), '[{{"variable":[{{"concept":"VARCHAR","id":"VARCHAR","value":"VARCHAR"}}],"value":"DOUBLE"}}]')) AS d
  FROM e WHERE json_type(json_extract(entry, '$.data')) = 'ARRAY'
)"""

STREAM_LANDED_OBSERVATIONS = f"""WITH p AS ({_PAGE} WHERE dataset = 'observation'),
good AS (SELECT request_id, page_no, fetched_at, body, json_extract(jb, '$[1]') AS recs FROM p WHERE jb IS NOT NULL AND NOT {_IS_ERROR}),
first AS (SELECT request_id, page_no, arg_min(recs, (fetched_at, body)) AS recs FROM good GROUP BY request_id, page_no)
SELECT request_id, page_no, r.indicator.id AS indicator_code, r.countryiso3code AS country_code, {_whole('r.date')} AS year, r.value
FROM (
  SELECT request_id, page_no,
         unnest(from_json(recs, '[{{"indicator":{{"id":"VARCHAR","value":"VARCHAR"}},"countryiso3code":"VARCHAR","date":"VARCHAR","value":"DOUBLE"}}]')) AS r
  FROM first WHERE json_type(recs) = 'ARRAY'
)"""

SELECT_DIMENSION_SLICES = f"""WITH filters(axis, members, all_members) AS (
  VALUES ('Counterpart-Area', ['XWD', 'XMU'], false), ('Maturity', NULL, true)
), f AS (SELECT axis, {_concept_key('axis')} AS ckey, members, all_members FROM filters),
cat AS (
  SELECT source_id, concept_id, {_concept_key('concept_id')} AS ckey,
         list_transform(coalesce(variable, []), lambda m: m.id) AS ml
  FROM source_concepts
), core AS (
  SELECT source_id, count(DISTINCT ckey) FILTER (WHERE ckey IN ('country', 'series', 'time')) AS n FROM cat GROUP BY source_id
), extra AS (
  SELECT c.source_id, c.concept_id, c.ckey, c.ml, f.members, f.all_members
  FROM cat c LEFT JOIN f USING (ckey) WHERE c.ckey NOT IN ('country', 'series', 'time')
), chosen AS (
  SELECT source_id, concept_id,
         CASE WHEN all_members THEN NULL
              WHEN members IS NOT NULL AND NOT list_has_all(ml, members) THEN 'unknown_member'
              WHEN members IS NOT NULL THEN NULL
              WHEN ckey = 'counterpart-area' AND list_contains(ml, 'WLD') THEN NULL
              WHEN len(ml) = 1 THEN NULL
              ELSE 'dimension_required' END AS error,
         CASE WHEN all_members THEN ml WHEN members IS NOT NULL THEN members
              WHEN ckey = 'counterpart-area' AND list_contains(ml, 'WLD') THEN ['WLD']
              WHEN len(ml) = 1 THEN ml END AS picked
  FROM extra
)
SELECT source_id, concept_id, CASE WHEN error IS NULL THEN list_sort(picked) END AS member_ids, error
FROM chosen WHERE source_id IN (SELECT source_id FROM core WHERE n = 3)
UNION ALL
SELECT s.source_id, f.axis, NULL, 'unknown_axis'
FROM (SELECT DISTINCT source_id FROM cat) s CROSS JOIN f
WHERE s.source_id IN (SELECT source_id FROM core WHERE n = 3)
  AND NOT EXISTS (SELECT 1 FROM cat c WHERE c.source_id = s.source_id AND c.ckey = f.ckey)
UNION ALL
SELECT source_id, NULL, NULL, 'missing_core_axes' FROM core WHERE n < 3"""

REFERENCE_QUERIES.update({
    "stream_landed_observations": STREAM_LANDED_OBSERVATIONS,
})

COUNTRY_YEAR_VIEW = f"""SELECT * EXCLUDE (dimension_count, loaded_at) FROM ({TIMESERIES_VIEW})"""

REFERENCE_QUERIES["country_year_view"] = COUNTRY_YEAR_VIEW
