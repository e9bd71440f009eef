"""DuckDB SQL stating what the queries return, over the same tables
(``web_lines``, ``wiki_lines``, ``device_export``) registered as views.

The statements are a second, independent formulation of each query's
meaning; tests run both and compare.  Queries whose result is open by
definition (ties in a sort, samples, estimates, partition ids) have no
statement.
"""

from __future__ import annotations

# Field separators of a whitespace edge list, spelled out for RE2, whose \s
# is ASCII-only: Java's Unicode white space plus U+001C..U+001F.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# DuckDB lower-cases with simple case mappings; these two rewrites give the
# full mappings Spark and Python use for the characters in the link dumps:
# capital I with dot above lowers to i + combining dot, and a capital sigma
# ending a word lowers to the final form.
def _full_lower(x: str) -> str:
    dotted = f"replace({x}, 'İ', 'i' || chr(775))"
    final_sigma = f"regexp_replace({dotted}, '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g')"
    return f"lower({final_sigma})"


def _strip_cr(x: str) -> str:
    return f"regexp_replace({x}, '\\r$', '')"


def _web_parsed(text_line_ends: bool = False) -> str:
    value = _strip_cr("value") if text_line_ends else "value"
    return (
        "SELECT line_id, f[1] AS src, f[2] AS dst FROM "
        f"(SELECT line_id, regexp_split_to_array({value}, '{WHITESPACE_CLASS}+') AS f FROM web_lines)"
    )


WIKI_KEPT_SQL = (
    "SELECT line_id, value FROM wiki_lines WHERE file_name LIKE 'link%' "
    "AND (value NOT LIKE '%:%' OR value LIKE '%Category:%')"
)


def _wiki_parsed(text_line_ends: bool = False) -> str:
    value = _strip_cr("value") if text_line_ends else "value"
    return (
        "SELECT line_id, f[1] AS src, f[2] AS dst FROM "
        f"(SELECT line_id, regexp_split_to_array({_full_lower(value)}, '\\t+') AS f FROM ({WIKI_KEPT_SQL}))"
    )


WEB_EDGES_SQL = _web_parsed()
WEB_TEXT_EDGES_SQL = _web_parsed(text_line_ends=True)
WIKI_EDGES_SQL = _wiki_parsed()
WIKI_TEXT_EDGES_SQL = _wiki_parsed(text_line_ends=True)


def _rank_iterations(edges_sql: str, iterations: int) -> str:
    """CTEs e (distinct edges), w (with degree) and r(k, node, rank) for k = 0..iterations."""
    return f"""WITH RECURSIVE
 e AS (SELECT DISTINCT src, dst FROM ({edges_sql})),
 w AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM e),
 r(k, node, rank) AS (
   SELECT DISTINCT 0, src, CAST(1.0 AS DOUBLE) FROM e
   UNION ALL
   SELECT any_value(r.k) + 1, w.dst, sum(r.rank / w.deg) * 0.85 + 0.15
   FROM r JOIN w ON w.src = r.node WHERE r.k < {iterations} GROUP BY w.dst)"""


def ranks_sql(edges_sql: str, iterations: int) -> str:
    """``node, rank`` after ``iterations`` of the unnormalised recurrence."""
    return f"{_rank_iterations(edges_sql, iterations)}\nSELECT node, rank FROM r WHERE k = {iterations}"


WEB_RANKS_SQL = ranks_sql(WEB_EDGES_SQL, 15)
WEB_TEXT_RANKS_SQL = ranks_sql(WEB_TEXT_EDGES_SQL, 15)
WIKI_RANKS_SQL = ranks_sql(WIKI_EDGES_SQL, 10)
WIKI_TEXT_RANKS_SQL = ranks_sql(WIKI_TEXT_EDGES_SQL, 10)


def _mean(ranks: str) -> str:
    return f"SELECT coalesce(avg(rank), 0.0) AS avg_rank FROM ({ranks})"


def _top(ranks: str, n: int, where: str = "TRUE") -> str:
    return (
        "SELECT position, node, rank FROM (SELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS BIGINT) "
        f"AS position, node, rank FROM ({ranks}) WHERE {where}) WHERE position <= {n}"
    )


_FIRST_ITERATION = f"""WITH e AS (SELECT DISTINCT src, dst FROM ({WEB_EDGES_SQL})),
 w AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM e),
 r1 AS (SELECT dst AS node, sum(1.0 / deg) * 0.85 + 0.15 AS rank FROM w GROUP BY dst)"""

LINKS_RANKS_JOIN_SQL = (
    f"{_FIRST_ITERATION}\nSELECT w.src, w.dst, w.deg AS out_degree, r1.rank FROM w JOIN r1 ON w.src = r1.node"
)
RANK_CONTRIBUTIONS_SQL = (
    f"{_FIRST_ITERATION}\nSELECT w.src, w.dst, r1.rank / w.deg AS contribution FROM w JOIN r1 ON w.src = r1.node"
)
CONTRIBUTION_SUM_SQL = (
    f"{_FIRST_ITERATION}\nSELECT w.dst AS node, sum(r1.rank / w.deg) AS total "
    "FROM w JOIN r1 ON w.src = r1.node GROUP BY w.dst"
)
RANK_DAMPING_SQL = f"SELECT node, total * 0.85 + 0.15 AS rank FROM ({CONTRIBUTION_SUM_SQL})"

GRAPH_PROFILE_SQL = f"""WITH p AS ({WEB_EDGES_SQL}),
 e AS (SELECT DISTINCT src, dst FROM p),
 s AS (SELECT DISTINCT src AS n FROM e),
 d AS (SELECT DISTINCT dst AS n FROM e)
SELECT (SELECT count(*) FROM p) AS lines,
       (SELECT count(*) FROM e) AS distinct_edges,
       (SELECT count(*) FROM (SELECT n FROM s UNION SELECT n FROM d)) AS nodes,
       (SELECT count(*) FROM s) AS sources,
       (SELECT count(*) FROM e WHERE src = dst) AS self_loops,
       (SELECT count(*) FROM s WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.n = s.n)) AS no_in_links,
       (SELECT count(*) FROM d WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.n = d.n)) AS dangling"""

OUT_DEGREE_SQL = f"SELECT src, count(DISTINCT dst) AS out_degree FROM ({WEB_EDGES_SQL}) GROUP BY src"
IN_DEGREE_SQL = f"SELECT dst AS node, count(DISTINCT src) AS in_degree FROM ({WEB_EDGES_SQL}) GROUP BY dst"

DEGREE_DISTRIBUTION_SQL = f"""SELECT 'out' AS kind, out_degree AS degree, count(*) AS nodes FROM ({OUT_DEGREE_SQL}) GROUP BY out_degree
UNION ALL
SELECT 'in' AS kind, in_degree AS degree, count(*) AS nodes FROM ({IN_DEGREE_SQL}) GROUP BY in_degree"""

DANGLING_NODES_SQL = (
    f"SELECT node, in_degree FROM ({IN_DEGREE_SQL}) i "
    f"WHERE NOT EXISTS (SELECT 1 FROM ({WEB_EDGES_SQL}) p WHERE p.src = i.node)"
)
SOURCE_ONLY_NODES_SQL = (
    f"SELECT src AS node, out_degree FROM ({OUT_DEGREE_SQL}) o "
    f"WHERE NOT EXISTS (SELECT 1 FROM ({WEB_EDGES_SQL}) p WHERE p.dst = o.src)"
)

RECIPROCAL_LINKS_SQL = f"""WITH e AS (SELECT DISTINCT src, dst FROM ({WIKI_EDGES_SQL}))
SELECT a.src AS node_a, a.dst AS node_b FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst"""

HUB_SOURCES_SQL = f"""WITH o AS ({OUT_DEGREE_SQL}), t AS (SELECT sum(out_degree) AS total FROM o)
SELECT position, src, out_degree, share FROM (
  SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, src) AS BIGINT) AS position, src, out_degree,
         out_degree / (SELECT total FROM t) AS share FROM o) WHERE position <= 20"""

RANK_SURVIVAL_SQL = f"""{_rank_iterations(WEB_EDGES_SQL, 15)},
 s AS (SELECT k, count(*) AS nodes, avg(rank) AS mean_rank, sum(rank) AS total_rank FROM r GROUP BY k)
SELECT CAST(g.k AS INTEGER) AS iteration, coalesce(s.nodes, 0) AS nodes,
       coalesce(s.mean_rank, 0.0) AS mean_rank, coalesce(s.total_rank, 0.0) AS total_rank
FROM range(0, 16) g(k) LEFT JOIN s ON s.k = g.k"""

ITERATION_TRACE_SQL = (
    f"{_rank_iterations(WIKI_EDGES_SQL, 10)}\nSELECT node, CAST(k AS INTEGER) AS iteration, rank FROM r"
)

RANK_CHANGE_SQL = f"""{_rank_iterations(WEB_EDGES_SQL, 15)},
 a AS (SELECT node, rank FROM r WHERE k = 14), b AS (SELECT node, rank FROM r WHERE k = 15)
SELECT coalesce(a.node, b.node) AS node, a.rank AS rank_14, b.rank AS rank_15, b.rank - a.rank AS delta
FROM a FULL OUTER JOIN b ON a.node = b.node"""

# Minimum-label propagation over undirected distinct edges; USING KEY keeps one
# label per node and the recursion ends when no label shrinks.
COMPONENTS_SQL = f"""WITH RECURSIVE
 e AS (SELECT DISTINCT src, dst FROM ({WEB_EDGES_SQL}) WHERE src <> dst),
 u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
 nodes AS (SELECT src AS node FROM ({WEB_EDGES_SQL}) UNION SELECT dst FROM ({WEB_EDGES_SQL})),
 lab(node, comp) USING KEY (node) AS (
   SELECT node, node FROM nodes
   UNION
   SELECT u.b, min(lab.comp) FROM lab JOIN u ON u.a = lab.node
   LEFT JOIN recurring.lab AS cur ON cur.node = u.b
   GROUP BY u.b, cur.comp HAVING min(lab.comp) < cur.comp)
SELECT node, comp AS component FROM lab"""

WEB_LINE_TRIAGE_SQL = f"""SELECT line_id, file_name,
  CASE WHEN len(f) < 2 THEN 'no_separator'
       WHEN starts_with(f[1], '#') THEN 'comment'
       WHEN regexp_matches(value, '^{WHITESPACE_CLASS}') THEN 'empty_source'
       WHEN coalesce(f[3], '') <> '' THEN 'extra_fields'
       ELSE 'edge' END AS verdict,
  CASE WHEN len(f) >= 2 THEN f[1] END AS src,
  CASE WHEN len(f) >= 2 THEN f[2] END AS dst
FROM (SELECT *, regexp_split_to_array(value, '{WHITESPACE_CLASS}+') AS f FROM web_lines)"""

WIKI_LINE_TRIAGE_SQL = f"""SELECT line_id, file_name, verdict,
  CASE WHEN verdict = 'edge' THEN f[1] END AS src, CASE WHEN verdict = 'edge' THEN f[2] END AS dst
FROM (SELECT line_id, file_name,
  CASE WHEN file_name NOT LIKE 'link%' THEN 'skipped_file'
       WHEN value LIKE '%:%' AND value NOT LIKE '%Category:%' THEN 'dropped_namespace'
       WHEN strpos(value, chr(9)) = 0 THEN 'no_tab'
       ELSE 'edge' END AS verdict,
  regexp_split_to_array({_full_lower('value')}, '\\t+') AS f FROM wiki_lines)"""

WIKI_NAMESPACE_COUNTS_SQL = """SELECT namespace, count(*) AS lines,
  sum(CASE WHEN value NOT LIKE '%:%' OR value LIKE '%Category:%' THEN 1 ELSE 0 END) AS kept
FROM (SELECT value, CASE WHEN strpos(split_part(value, chr(9), 1), ':') > 0
                        THEN split_part(split_part(value, chr(9), 1), ':', 1) ELSE '' END AS namespace
      FROM wiki_lines WHERE file_name LIKE 'link%')
GROUP BY namespace"""

WIKI_CASE_COLLISIONS_SQL = f"""WITH t AS (
  SELECT unnest([f[1], f[2]]) AS written FROM
    (SELECT regexp_split_to_array(value, '\\t+') AS f FROM ({WIKI_KEPT_SQL})))
SELECT {_full_lower('written')} AS title, count(DISTINCT written) AS spellings, count(*) AS uses
FROM t WHERE written IS NOT NULL GROUP BY 1 HAVING count(DISTINCT written) >= 2"""

# Export: normalised event time, country code and numeric reading id.
_EVENT_TIME = """CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{13}') THEN epoch_ms(CAST(trim(timestamp) AS BIGINT))
       WHEN regexp_full_match(trim(timestamp), '[0-9]{10}') THEN epoch_ms(CAST(trim(timestamp) AS BIGINT) * 1000)
       WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
            THEN try_strptime(trim(timestamp), '%Y-%m-%dT%H:%M:%SZ') END"""
_COUNTRY = "nullif(upper(trim(cca2)), '')"
_RID = "CAST(trim(reading_id) AS HUGEINT)"
_EXPORT_COLUMNS = (
    "reading_id, device_id, device_name, ip, cca2, country, latitude, longitude, temp, humidity, "
    "battery_level, co2_level, status, timestamp, note"
)
_DISTINCT_EXPORT = f"SELECT DISTINCT {_EXPORT_COLUMNS} FROM device_export"

_TIES = ", ".join(f"{c} ASC NULLS FIRST" for c in _EXPORT_COLUMNS.split(", ") if c not in ("cca2", "timestamp"))

SORT_MULTI_KEY_SQL = (
    f"SELECT row_number() OVER (ORDER BY cca2 ASC NULLS FIRST, timestamp DESC NULLS LAST, {_TIES}) AS pos, "
    f"{_EXPORT_COLUMNS} FROM device_export"
)
SORTED_TOP_N_SQL = (
    f"SELECT * FROM (SELECT row_number() OVER (ORDER BY cca2 ASC NULLS FIRST, timestamp ASC NULLS FIRST, {_TIES}) "
    f"AS pos, {_EXPORT_COLUMNS} FROM device_export) WHERE pos <= 10"
)
_CSV_COLUMNS = [c for c in _EXPORT_COLUMNS.split(", ")]
# The sort job reads empty fields as null, sorts, and writes trimmed values.
CSV_SORT_JOB_SQL = (
    "SELECT row_number() OVER (ORDER BY "
    + ", ".join(f"nullif({c}, '') ASC NULLS FIRST" for c in ["cca2", "timestamp"] + [c for c in _CSV_COLUMNS if c not in ("cca2", "timestamp")])
    + ") AS pos, "
    + ", ".join(f"nullif(trim({c}), '') AS {c}" for c in _CSV_COLUMNS)
    + " FROM device_export"
)

EXPORT_COUNTRY_COUNTS_SQL = (
    "SELECT cca2, count(*) AS rows, count(DISTINCT device_id) AS devices FROM device_export GROUP BY cca2"
)
EXPORT_DEDUP_SQL = _DISTINCT_EXPORT

EXPORT_LATEST_SQL = f"""SELECT device_id, reading_id, event_time, cca2, temp FROM (
  SELECT device_id, reading_id, {_EVENT_TIME} AS event_time, cca2, temp,
         row_number() OVER (PARTITION BY device_id ORDER BY {_EVENT_TIME} DESC, {_RID} DESC) AS rn
  FROM device_export WHERE {_EVENT_TIME} IS NOT NULL) WHERE rn = 1"""

EXPORT_TIMESTAMP_AUDIT_SQL = """SELECT format, count(*) AS rows FROM (SELECT
  CASE WHEN timestamp IS NULL THEN 'null' WHEN timestamp = '' THEN 'empty'
       WHEN regexp_full_match(timestamp, '[0-9]{13}') THEN 'millis'
       WHEN regexp_full_match(timestamp, '[0-9]{10}') THEN 'seconds'
       WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN 'iso'
       ELSE 'other' END AS format FROM device_export) GROUP BY format"""

EXPORT_TOP_PER_COUNTRY_SQL = f"""SELECT country_code, CAST(position AS INTEGER) AS position, reading_id, event_time FROM (
  SELECT {_COUNTRY} AS country_code, reading_id, {_EVENT_TIME} AS event_time,
         row_number() OVER (PARTITION BY {_COUNTRY} ORDER BY {_EVENT_TIME} DESC, {_RID} DESC) AS position
  FROM ({_DISTINCT_EXPORT}) WHERE {_COUNTRY} IS NOT NULL AND {_EVENT_TIME} IS NOT NULL) WHERE position <= 3"""

EXPORT_LATE_ROWS_SQL = f"""SELECT reading_id, event_time, seen_before,
       CAST(floor((epoch_us(seen_before) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lateness_seconds
FROM (SELECT reading_id, {_EVENT_TIME} AS event_time,
             max({_EVENT_TIME}) OVER (ORDER BY {_RID} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
      FROM ({_DISTINCT_EXPORT}))
WHERE event_time IS NOT NULL AND epoch_us(seen_before) - epoch_us(event_time) > 3600000000"""

EXPORT_SORT_NUMERIC_TIME_SQL = f"""SELECT row_number() OVER (ORDER BY country_code ASC NULLS LAST, event_time ASC NULLS LAST,
       reading_id ASC NULLS FIRST, timestamp ASC NULLS FIRST) AS pos, country_code, event_time, reading_id, timestamp
FROM (SELECT {_COUNTRY} AS country_code, {_EVENT_TIME} AS event_time, reading_id, timestamp FROM device_export)"""

EXPORT_HOURLY_SQL = f"""SELECT date_trunc('hour', event_time) AS hour, country_code, count(*) AS readings FROM (
  SELECT {_EVENT_TIME} AS event_time, {_COUNTRY} AS country_code FROM ({_DISTINCT_EXPORT}))
WHERE event_time IS NOT NULL GROUP BY ALL"""

EXPORT_STREAM_HOURLY_SQL = f"""SELECT date_trunc('hour', event_time) AS hour, country_code, count(*) AS readings FROM (
  SELECT {_EVENT_TIME} AS event_time, {_COUNTRY} AS country_code FROM device_export)
WHERE event_time IS NOT NULL GROUP BY ALL"""

EXPORT_DEVICE_SUMMARY_SQL = f"""SELECT device_id, count(*) AS readings, min(event_time) AS first_time,
       max(event_time) AS last_time, avg(t) AS avg_temp FROM (
  SELECT device_id, {_EVENT_TIME} AS event_time,
         CASE WHEN regexp_full_match(trim(temp), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN CAST(trim(temp) AS DOUBLE) END AS t
  FROM ({_DISTINCT_EXPORT})) GROUP BY device_id"""

EXPORT_PARTITIONED_SQL = """SELECT nullif(cca2, '') AS cca2, count(*) AS rows,
       min(nullif(trim(timestamp), '')) AS first_timestamp, max(nullif(trim(timestamp), '')) AS last_timestamp
FROM device_export GROUP BY 1"""

CSV_SCAN_SQL = "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in _EXPORT_COLUMNS.split(", ")) + " FROM device_export"
CSV_SINK_SQL = "SELECT " + ", ".join(f"nullif(trim({c}), '') AS {c}" for c in _EXPORT_COLUMNS.split(", ")) + " FROM device_export"

TEXT_SCAN_SQL = f"SELECT {_strip_cr('value')} AS value FROM web_lines"
TEXT_SCAN_GLOB_SQL = f"SELECT {_strip_cr('value')} AS value FROM wiki_lines WHERE file_name LIKE 'link%'"


WEB_LATER_EDGES_SQL = WEB_EDGES_SQL.replace("FROM web_lines", "FROM web_lines_later")

WEB_DUMP_CHANGES_SQL = f"""WITH a AS (SELECT DISTINCT src, dst FROM ({WEB_EDGES_SQL})),
 b AS (SELECT DISTINCT src, dst FROM ({WEB_LATER_EDGES_SQL}))
SELECT *, 'removed' AS change FROM (FROM a EXCEPT FROM b) UNION ALL SELECT *, 'added' FROM (FROM b EXCEPT FROM a)"""

PAGERANK_TOP_MOVERS_SQL = f"""SELECT node, a.rank AS rank_before, b.rank AS rank_after, b.rank - a.rank AS delta
FROM ({WEB_RANKS_SQL}) a JOIN ({ranks_sql(WEB_LATER_EDGES_SQL, 15)}) b USING (node) ORDER BY abs(delta) DESC, node LIMIT 100"""


def _number(column: str, kind: str) -> str:
    fraction = r"(\.[0-9]+)?" if kind == "DOUBLE" else ""
    text = f"trim({column})"
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+{fraction}') THEN try_cast({text} AS {kind}) END"


# Typed value of each column to convert; the name in the typed table comes first.
_TYPED = {
    "reading_id": ("reading_id", _number("reading_id", "BIGINT")),
    "device_id": ("device_id", _number("device_id", "BIGINT")),
    **{c: (c, _number(c, "DOUBLE")) for c in ("latitude", "longitude", "temp")},
    **{c: (c, _number(c, "INTEGER")) for c in ("humidity", "battery_level", "co2_level")},
    "timestamp": ("event_time", _EVENT_TIME),
}
EXPORT_TYPED_LOAD_SQL = (
    "SELECT " + ", ".join(f"{_TYPED[c][1]} AS {_TYPED[c][0]}" if c in _TYPED else c for c in _EXPORT_COLUMNS.split(", "))
    + " FROM (SELECT DISTINCT * FROM device_export) WHERE "
    + " AND ".join(f"(coalesce(trim({c}), '') = '' OR {sql} IS NOT NULL)" for c, (_, sql) in _TYPED.items())
)


def oracle_statements() -> dict[str, str]:
    """Query name -> DuckDB statement returning the same rows."""
    web_text_ranks = WEB_TEXT_RANKS_SQL
    wiki_text_ranks = WIKI_TEXT_RANKS_SQL
    return {
        "rank_text_scan": web_text_ranks,
        "rank_text_sink_single": f"SELECT node, rank, CAST(1 AS BIGINT) AS data_files FROM ({web_text_ranks})",
        "weakly_connected_components": COMPONENTS_SQL,
        "web_rank_mean": _mean(web_text_ranks),
        "rank_mean": _mean(WIKI_RANKS_SQL),
        "web_line_triage": WEB_LINE_TRIAGE_SQL,
        "wiki_line_triage": WIKI_LINE_TRIAGE_SQL,
        "csv_sink": CSV_SINK_SQL,
        "text_scan": TEXT_SCAN_SQL,
        "text_scan_glob": TEXT_SCAN_GLOB_SQL,
        "edges_whitespace": WEB_EDGES_SQL,
        "wiki_namespace_filter": WIKI_KEPT_SQL,
        "edges_wiki": WIKI_EDGES_SQL,
        "edges_distinct": f"SELECT src, dst, count(*) AS copies FROM ({WIKI_EDGES_SQL}) GROUP BY src, dst",
        "adjacency_lists": f"SELECT src, list_sort(list(DISTINCT dst)) AS neighbors FROM ({WEB_EDGES_SQL}) GROUP BY src",
        "out_degree": OUT_DEGREE_SQL,
        "in_degree": IN_DEGREE_SQL,
        "rank_init": f"SELECT DISTINCT src AS node, CAST(1.0 AS DOUBLE) AS rank FROM ({WIKI_EDGES_SQL})",
        "links_ranks_join": LINKS_RANKS_JOIN_SQL,
        "rank_contributions": RANK_CONTRIBUTIONS_SQL,
        "contribution_sum": CONTRIBUTION_SUM_SQL,
        "rank_damping": RANK_DAMPING_SQL,
        "partition_by_key": f"SELECT src, count(DISTINCT dst) AS edges, CAST(1 AS BIGINT) AS partitions FROM ({WEB_EDGES_SQL}) GROUP BY src",
        "approx_top_targets": (
            f"SELECT dst AS node, count(*) AS lines_estimate FROM ({WEB_EDGES_SQL}) GROUP BY dst "
            "HAVING count(*) >= CAST(0.005 AS DOUBLE) * (SELECT count(*) FROM web_lines)"
        ),
        "coalesce_partitions": "SELECT count(*) AS rows, CAST(30 AS BIGINT) AS partitions FROM web_lines",
        "rebalance": f"SELECT count(*) AS rows, CAST(200 AS BIGINT) AS partitions FROM (SELECT DISTINCT src, dst FROM ({WIKI_EDGES_SQL}))",
        "cache_reuse": f"SELECT DISTINCT src, dst FROM ({WEB_EDGES_SQL})",
        "graph_profile": GRAPH_PROFILE_SQL,
        "degree_distribution": DEGREE_DISTRIBUTION_SQL,
        "dangling_nodes": DANGLING_NODES_SQL,
        "source_only_nodes": SOURCE_ONLY_NODES_SQL,
        "reciprocal_links": RECIPROCAL_LINKS_SQL,
        "hub_sources": HUB_SOURCES_SQL,
        "top_ranked_pages": _top(WEB_RANKS_SQL, 100),
        "wiki_top_categories": _top(WIKI_RANKS_SQL, 20, "node LIKE 'category:%'"),
        "rank_survival_by_iteration": RANK_SURVIVAL_SQL,
        "pagerank_iteration_trace": ITERATION_TRACE_SQL,
        "rank_change_last_iteration": RANK_CHANGE_SQL,
        "wiki_namespace_counts": WIKI_NAMESPACE_COUNTS_SQL,
        "wiki_case_collisions": WIKI_CASE_COLLISIONS_SQL,
        "sort_multi_key": SORT_MULTI_KEY_SQL,
        "sorted_top_n": SORTED_TOP_N_SQL,
        "export_sort_numeric_time": EXPORT_SORT_NUMERIC_TIME_SQL,
        "export_country_counts": EXPORT_COUNTRY_COUNTS_SQL,
        "export_dedup": EXPORT_DEDUP_SQL,
        "export_latest_per_device": EXPORT_LATEST_SQL,
        "export_timestamp_audit": EXPORT_TIMESTAMP_AUDIT_SQL,
        "export_top_n_per_country": EXPORT_TOP_PER_COUNTRY_SQL,
        "export_late_rows": EXPORT_LATE_ROWS_SQL,
        "export_partitioned_write": EXPORT_PARTITIONED_SQL,
        "export_hourly_counts": EXPORT_HOURLY_SQL,
        "export_device_summary": EXPORT_DEVICE_SUMMARY_SQL,
        "export_typed_load": EXPORT_TYPED_LOAD_SQL,
    }
