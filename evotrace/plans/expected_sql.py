"""SQL (DuckDB dialect) stating what the jobs return.

Each constant is a standalone query over the raw line tables registered as
views under their own names. The
tests run it next to the Spark job and compare the rows. The SQL is written
for clarity, not speed: it deduplicates whole tables first and parses with
RE2 regexes.
"""

from __future__ import annotations

# --- shared fragments -------------------------------------------------------------

_MEAS = (r"(?s)^(\S+)\s+(\S+)\s+\[([^\]\s]*)\]\s+(\S+)\s+"
         r"<MEASUREMENT-(\d+)>\s+<STEP-(\d+)>\s+\[(.+)\]")
_PAIR = r"\{(\w+),([-.0-9]+)\}"
_DECIMAL = r"-?(\d+\.?\d*|\.\d+)"

ANY_DEPTH = "path LIKE '/data/evo/logs/%' AND path LIKE '%/console.log'"
FIXED_DEPTH = r"regexp_full_match(path, '/data/evo/logs/[^/]+/[^/]+/[^/]+/console\.log')"
WITH_ROTATED = (r"path LIKE '/data/evo/logs/%' AND "
                r"regexp_full_match(string_split(path, '/')[-1], 'console\.log(\.\d+)?')")


def metric(name: str) -> str:
    """SQL for the value of the last ``{name,number}`` pair of an entry's payload."""
    return (f"CAST(regexp_extract_all(payload, '\\{{{name},([-.0-9]+)\\}}', 1)[-1] AS DOUBLE)")


def entries_ctes(files: str = ANY_DEPTH, p: str = "", table: str = "console_lines") -> str:
    """CTEs ``<p>cand`` (parsed measurement lines, copies removed) and ``<p>ent`` (accepted)."""
    return f"""
{p}src AS (SELECT DISTINCT path, line_no, line FROM {table} WHERE {files}),
{p}g AS (
  SELECT path, line_no, line,
         regexp_extract(line, '{_MEAS}', ['d', 't', 'lvl', 'origin', 'tick', 'step', 'payload']) AS m
  FROM {p}src WHERE regexp_matches(line, '{_MEAS}')),
{p}cand AS (
  SELECT path, line_no, line,
         split_part(substr(path, 16), '/', 1) AS series,
         string_split(path, '/')[-3] AS experiment,
         string_split(path, '/')[-2] AS node,
         m.origin AS origin, m.d || ' ' || m.t AS clock_text,
         CAST(m.tick AS BIGINT) AS tick, CAST(m.step AS BIGINT) AS step, m.payload AS payload,
         coalesce(list_bool_or(list_transform(regexp_extract_all(m.payload, '{_PAIR}', 2),
                  lambda x: NOT regexp_full_match(x, '{_DECIMAL}'))), false) AS bad
  FROM {p}g),
{p}ent AS (SELECT * FROM {p}cand WHERE NOT bad)
"""


def entries_cte(files: str = ANY_DEPTH) -> str:
    """A WITH clause defining ``cand`` and ``ent`` for the chosen files."""
    return "WITH " + entries_ctes(files)


def _m_of_t(files: str = ANY_DEPTH) -> str:
    return entries_cte(files) + f""",
bf AS (SELECT series, experiment, tick, {metric('best_fitness')} AS v FROM ent),
m AS (SELECT series, experiment, tick, max(v) AS value FROM bf WHERE v IS NOT NULL
      GROUP BY series, experiment, tick)
"""


# --- console logs -----------------------------------------------------------------

BEST_FITNESS_CHART = _m_of_t() + """
SELECT series, tick, avg(value) AS value FROM m GROUP BY series, tick ORDER BY series, tick
"""

ROTATED_LOGS_BEST_FITNESS_CURVE = _m_of_t(WITH_ROTATED) + """
SELECT series, tick, avg(value) AS value FROM m GROUP BY series, tick ORDER BY series, tick
"""

BEST_FITNESS_POOLED_CHART = entries_cte(FIXED_DEPTH) + f"""
SELECT series, tick, max(v) AS value
FROM (SELECT series, tick, {metric('best_fitness')} AS v FROM ent) WHERE v IS NOT NULL
GROUP BY series, tick ORDER BY series, tick
"""

ENERGY_POOLED_CHART = entries_cte(FIXED_DEPTH) + f"""
SELECT series, tick, avg(v) AS value
FROM (SELECT series, tick, {metric('total_energy')} AS v FROM ent) WHERE v IS NOT NULL
GROUP BY series, tick ORDER BY series, tick
"""

ENERGY_CURVE = entries_cte(FIXED_DEPTH) + f"""
SELECT series, tick, avg(e) AS value FROM (
  SELECT series, experiment, tick, avg(v) AS e
  FROM (SELECT series, experiment, tick, {metric('total_energy')} AS v FROM ent) WHERE v IS NOT NULL
  GROUP BY series, experiment, tick)
GROUP BY series, tick ORDER BY series, tick
"""

CHART_SERIES = _m_of_t() + """
, curve AS (SELECT series, tick, avg(value) AS value FROM m GROUP BY series, tick)
SELECT series, list(tick ORDER BY tick) AS xs, list(value ORDER BY tick) AS ys
FROM curve GROUP BY series ORDER BY series
"""

def _rates_ctes(p: str = "") -> str:
    return entries_ctes(FIXED_DEPTH, p) + f"""
, {p}rp AS (
  SELECT CAST(series AS BIGINT) AS nodes_count, experiment, node, tick, {metric('reproduction')} AS v
  FROM {p}ent WHERE regexp_full_match(series, '\\d+'))
, win AS (SELECT * FROM {p}rp WHERE v IS NOT NULL AND tick > 50 AND tick < 250)
, rates AS (SELECT nodes_count, experiment, sum(v) / 200.0 AS value, count(DISTINCT tick) AS ticks
            FROM win GROUP BY nodes_count, experiment)
"""


_RATES = "WITH " + _rates_ctes()

REPRODUCTION_THROUGHPUT_CHART = _RATES + """
SELECT nodes_count, avg(value) AS value FROM rates GROUP BY nodes_count ORDER BY nodes_count
"""

EXPERIMENT_THROUGHPUT = _RATES + """
SELECT nodes_count, experiment, value, ticks FROM rates
"""

NODE_THROUGHPUT = _RATES + """
, nodes AS (SELECT nodes_count, experiment, node, sum(v) AS total FROM win
            GROUP BY nodes_count, experiment, node)
SELECT nodes_count, experiment, node, total / 200.0 AS value,
       CASE WHEN sum(total) OVER (PARTITION BY nodes_count, experiment) = 0 THEN NULL
            ELSE total / sum(total) OVER (PARTITION BY nodes_count, experiment) END AS share
FROM nodes
"""

SCALING_EFFICIENCY = _RATES + """
, tp AS (SELECT nodes_count, avg(value) AS value FROM rates GROUP BY nodes_count)
, base AS (SELECT nodes_count AS b, value AS vb FROM tp ORDER BY nodes_count LIMIT 1)
SELECT nodes_count, value AS throughput,
       CASE WHEN vb <> 0 THEN value / vb END AS speedup,
       CASE WHEN vb <> 0 THEN value / vb * b / nodes_count END AS efficiency
FROM tp, base ORDER BY nodes_count
"""

THROUGHPUT_REJECTS = entries_cte(FIXED_DEPTH) + f"""
SELECT path, line_no, series, 'non_numeric_series' AS reason
FROM ent WHERE {metric('reproduction')} IS NOT NULL AND NOT regexp_full_match(series, '\\d+')
"""

MEASUREMENT_ENTRIES = entries_cte() + f"""
SELECT path, line_no, series, experiment, node, tick, step,
       map_from_entries(list_transform(
         list_distinct(regexp_extract_all(payload, '{_PAIR}', 1)),
         lambda k: {{'key': k, 'value': CAST(regexp_extract_all(payload, '\\{{' || k || ',([-.0-9]+)\\}}', 1)[-1] AS DOUBLE)}})) AS metrics
FROM ent
"""

ROTATED_ONLY = (r"path LIKE '/data/evo/logs/%' AND "
                r"regexp_full_match(string_split(path, '/')[-1], 'console\.log\.\d+')")

ROTATED_LOG_ENTRIES = entries_cte(ROTATED_ONLY) + f"""
SELECT path, line_no, series, experiment, node, tick, step,
       map_from_entries(list_transform(
         list_distinct(regexp_extract_all(payload, '{_PAIR}', 1)),
         lambda k: {{'key': k, 'value': CAST(regexp_extract_all(payload, '\\{{' || k || ',([-.0-9]+)\\}}', 1)[-1] AS DOUBLE)}})) AS metrics
FROM ent
"""

CONSOLE_REJECTS = entries_cte() + f"""
SELECT path, line_no,
       CASE WHEN bad THEN 'bad_number' ELSE 'missing_best_fitness' END AS reason, line
FROM cand WHERE bad OR {metric('best_fitness')} IS NULL
"""

METRIC_SAMPLES = entries_cte() + f"""
SELECT path, line_no, series, experiment, tick, v AS value
FROM (SELECT *, {metric('total_energy')} AS v FROM ent) WHERE v IS NOT NULL
"""

EXPERIMENT_TICK_STATS = entries_cte() + f"""
SELECT series, experiment, tick, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value,
       sum(v) AS sum_value, count(*) AS entries
FROM (SELECT *, {metric('best_fitness')} AS v FROM ent) WHERE v IS NOT NULL
GROUP BY series, experiment, tick
"""

ISLAND_BEST_FITNESS_CURVES = entries_cte() + f"""
SELECT series, experiment, node, origin, tick, max(v) AS value, count(*) AS entries
FROM (SELECT *, {metric('best_fitness')} AS v FROM ent) WHERE v IS NOT NULL
GROUP BY series, experiment, node, origin, tick
"""

ENERGY_FITNESS_CORRELATION = entries_cte() + f"""
, pt AS (SELECT series, experiment, tick, avg({metric('total_energy')}) AS e,
                max({metric('best_fitness')}) AS m
         FROM ent GROUP BY series, experiment, tick)
SELECT series, experiment,
       count(*) FILTER (WHERE e IS NOT NULL AND m IS NOT NULL) AS pairs,
       CASE WHEN count(*) FILTER (WHERE e IS NOT NULL AND m IS NOT NULL) >= 2
             AND var_samp(e) FILTER (WHERE e IS NOT NULL AND m IS NOT NULL) > 0
             AND var_samp(m) FILTER (WHERE e IS NOT NULL AND m IS NOT NULL) > 0
            THEN corr(e, m) FILTER (WHERE e IS NOT NULL AND m IS NOT NULL) END AS correlation
FROM pt GROUP BY series, experiment
"""

MEASUREMENT_CLOCK_SKEW = entries_cte() + """
, c AS (SELECT series, experiment, tick, strptime(clock_text, '%Y-%m-%d %H:%M:%S.%g') AS clock FROM ent)
SELECT series, experiment, tick, count(*) AS entries, min(clock) AS first_clock,
       max(clock) AS last_clock, date_diff('millisecond', min(clock), max(clock)) AS skew_ms
FROM c GROUP BY series, experiment, tick
"""

LONG_RUN_HOURLY_SUMMARY = entries_cte() + f"""
SELECT series, experiment, CAST(floor((tick - 1) / 3600) AS BIGINT) AS hour, count(*) AS entries,
       max({metric('best_fitness')}) AS best, avg({metric('total_energy')}) AS mean_energy,
       coalesce(sum({metric('reproduction')}), 0) AS reproduction
FROM ent GROUP BY ALL
"""

EXPERIMENT_SUMMARY = entries_cte() + f"""
, e AS (SELECT *, {metric('best_fitness')} AS v FROM ent)
, last AS (SELECT series, experiment, max(tick) AS last_tick FROM e GROUP BY ALL)
SELECT e.series, e.experiment, count(DISTINCT node) AS nodes,
       count(DISTINCT (node, origin)) AS islands, count(*) AS entries, min(tick) AS first_tick,
       max(tick) AS last_tick, count(DISTINCT tick) AS ticks,
       max(v) FILTER (WHERE tick = last.last_tick) AS final_best, max(v) AS overall_best
FROM e JOIN last USING (series, experiment) GROUP BY e.series, e.experiment
"""

SEARCH_EFFICIENCY = entries_cte() + f"""
, e AS (SELECT series, experiment, tick, {metric('best_fitness')} AS bf, {metric('reproduction')} AS rp FROM ent)
, t AS (SELECT series, experiment, tick, max(bf) AS m, sum(rp) AS rp FROM e GROUP BY ALL)
, x AS (SELECT series, experiment,
               arg_min(m, tick) FILTER (WHERE m IS NOT NULL) AS first_best,
               arg_max(m, tick) FILTER (WHERE m IS NOT NULL) AS final_best,
               coalesce(sum(rp), 0) AS reproductions,
               count(m) AS n_m
        FROM t GROUP BY ALL)
SELECT series, experiment, first_best, final_best, final_best - first_best AS improvement,
       CAST(reproductions AS DOUBLE) AS reproductions,
       CASE WHEN reproductions > 0 THEN (final_best - first_best) / reproductions * 1000 END AS gain_per_1000
FROM x WHERE n_m > 0
"""

TIME_TO_TARGET = _m_of_t() + """
SELECT series, experiment, min(tick) FILTER (WHERE value >= -500) AS first_tick,
       arg_min(value, tick) FILTER (WHERE value >= -500) AS best_at_first
FROM m GROUP BY series, experiment
"""

RUNNING_BEST_FITNESS_CURVE = _m_of_t() + """
, b AS (SELECT series, experiment, tick,
               max(value) OVER (PARTITION BY series, experiment ORDER BY tick) AS bsf FROM m)
SELECT series, tick, avg(bsf) AS value FROM b GROUP BY series, tick ORDER BY series, tick
"""

BEST_FITNESS_SPREAD = _m_of_t() + """
SELECT series, tick, count(*) AS experiments, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM m GROUP BY series, tick
"""

FITNESS_PLATEAUS = _m_of_t() + """
, b AS (SELECT series, experiment, tick,
               max(value) OVER (PARTITION BY series, experiment ORDER BY tick) AS bsf FROM m)
, f AS (SELECT *, lag(bsf) OVER (PARTITION BY series, experiment ORDER BY tick) AS prev FROM b)
, imp AS (SELECT *, (prev IS NULL OR bsf > prev) AS improves FROM f)
, grp AS (SELECT *, sum(CASE WHEN improves THEN 1 ELSE 0 END)
                    OVER (PARTITION BY series, experiment ORDER BY tick) AS g FROM imp)
, runs AS (SELECT series, experiment, min(tick) AS start_tick, max(tick) AS end_tick,
                  count(*) AS ticks, max(bsf) AS level
           FROM grp WHERE NOT improves GROUP BY series, experiment, g)
SELECT * FROM runs WHERE end_tick - start_tick + 1 >= 20
"""

SERIES_COMPARISON = _m_of_t() + ", " + _rates_ctes("fx_") + """
, curve AS (SELECT series, tick, avg(value) AS value FROM m GROUP BY series, tick)
, s AS (SELECT series, max(tick) AS last_tick, arg_max(value, tick) AS final_value,
               max(value) AS best_value FROM curve GROUP BY series)
, x AS (SELECT series, count(DISTINCT experiment) AS experiments FROM m GROUP BY series)
, tp AS (SELECT nodes_count, avg(value) AS throughput FROM rates GROUP BY nodes_count)
SELECT s.series, x.experiments, s.last_tick, s.final_value, s.best_value, tp.throughput
FROM s JOIN x USING (series)
LEFT JOIN tp ON regexp_full_match(s.series, '\\d+') AND tp.nodes_count = TRY_CAST(s.series AS BIGINT)
"""

METRIC_NAME_CATALOG = entries_cte() + f"""
, pairs AS (
  SELECT DISTINCT path, line_no, series, experiment, k AS metric,
         CAST(regexp_extract_all(payload, '\\{{' || k || ',([-.0-9]+)\\}}', 1)[-1] AS DOUBLE) AS value
  FROM (SELECT *, unnest(list_distinct(regexp_extract_all(payload, '{_PAIR}', 1))) AS k FROM ent))
SELECT series, metric, count(*) AS entries, count(DISTINCT experiment) AS experiments,
       min(value) AS min_value, max(value) AS max_value
FROM pairs GROUP BY series, metric
"""

# --- metric files -----------------------------------------------------------------

_READINGS = r"""
WITH src AS (SELECT DISTINCT path, line_no, line FROM metric_lines WHERE path LIKE '/data/evo/results/%'),
f AS (SELECT path, line_no, line, string_split(line, ',') AS parts FROM src),
c AS (
  SELECT path, line_no, line,
    CASE WHEN len(parts) < 2 THEN 'too_few_fields'
         WHEN NOT regexp_full_match(trim(parts[1]), '[+-]?\d+') THEN 'bad_timestamp'
         WHEN NOT regexp_full_match(trim(parts[2]),
              '[+-]?(((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)|(?i:nan|inf|infinity))') THEN 'bad_value'
    END AS reason,
    parts
  FROM f),
readings AS (
  SELECT path, line_no, split_part(substr(path, 19), '/', 1) AS series,
         string_split(path, '/')[-5] AS experiment, string_split(path, '/')[-4] AS host,
         string_split(path, '/')[-3] AS node, string_split(path, '/')[-2] AS population,
         string_split(path, '/')[-1] AS metric,
         CAST(trim(parts[1]) AS BIGINT) AS timestamp, CAST(trim(parts[2]) AS DOUBLE) AS value
  FROM c WHERE reason IS NULL),
latest AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY path, timestamp ORDER BY line_no DESC) = 1),
secs AS (SELECT *, timestamp - min(timestamp) OVER (PARTITION BY path) AS second FROM latest)
"""

METRIC_READINGS = _READINGS + """
SELECT path, line_no, series, experiment, host, node, population, metric, timestamp, value FROM readings
"""

METRIC_REJECTS = _READINGS + """
SELECT path, line_no, reason, line FROM c WHERE reason IS NOT NULL
"""

METRIC_READINGS_UPSERT = _READINGS + """
SELECT path, timestamp, value, line_no FROM latest
"""

METRIC_FILE_SECONDS = _READINGS + """
SELECT path, series, experiment, population, metric, second, value FROM secs
"""

_EXACT = r"regexp_full_match(path, '/data/evo/results/[^/]+/[^/]+/[^/]+/[^/]+/[^/]+/{metric}')"

MIN_FITNESS_CHART = _READINGS + f"""
, kept AS (SELECT * FROM secs WHERE {_EXACT.format(metric='fitness')} AND value > -10000 AND NOT isnan(value))
SELECT series, second AS tick, avg(mn) AS value
FROM (SELECT series, experiment, second, min(value) AS mn FROM kept GROUP BY ALL)
GROUP BY series, second ORDER BY series, tick
"""

_PANEL = _READINGS + f"""
, a AS (SELECT * FROM secs WHERE {_EXACT.format(metric='agents_count')} AND isfinite(value))
, pe AS (SELECT series, experiment, second, min(value) AS mn, max(value) AS mx, avg(value) AS av,
                sum(value) AS tot FROM a GROUP BY ALL)
, panel AS (SELECT series, second AS tick,
                   CAST(trunc(round(avg(mn), 9)) AS BIGINT) AS min_agents,
                   CAST(trunc(round(avg(mx), 9)) AS BIGINT) AS max_agents,
                   CAST(trunc(round(avg(av), 9)) AS BIGINT) AS avg_agents,
                   CAST(trunc(round(avg(tot), 9)) AS BIGINT) AS total_agents
            FROM pe GROUP BY series, second)
"""

AGENTS_COUNT_PANEL = _PANEL + "SELECT * FROM panel ORDER BY series, tick\n"
AGENTS_COUNT_MIN = _PANEL + "SELECT series, tick, min_agents AS value FROM panel ORDER BY series, tick\n"
AGENTS_COUNT_MAX = _PANEL + "SELECT series, tick, max_agents AS value FROM panel ORDER BY series, tick\n"
AGENTS_COUNT_AVG = _PANEL + "SELECT series, tick, avg_agents AS value FROM panel ORDER BY series, tick\n"
AGENTS_COUNT_TOTAL = _PANEL + "SELECT series, tick, total_agents AS value FROM panel ORDER BY series, tick\n"

AGENTS_COUNT_REJECTS = _READINGS + f"""
SELECT path, second, line_no, value, 'non_finite' AS reason
FROM secs WHERE {_EXACT.format(metric='agents_count')} AND NOT isfinite(value)
"""

POPULATION_LIFETIME_SUMMARY = _READINGS + """
, a AS (SELECT path, series, experiment, population, second,
               CASE WHEN isnan(value) THEN NULL ELSE value > 0 END AS alive,
               (NOT isnan(value) AND value < 10) AS low
        FROM secs WHERE metric = 'agents_count')
, p AS (SELECT *, lag(alive) OVER w AS prev_alive, lag(low) OVER w AS prev_low
        FROM a WINDOW w AS (PARTITION BY path ORDER BY second))
, r AS (SELECT *, sum(CASE WHEN low AND NOT coalesce(prev_low, false) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY path ORDER BY second) AS run FROM p)
, runs AS (SELECT path, run, count(*) AS n FROM r WHERE low GROUP BY path, run)
SELECT path, series, experiment, population, count(*) AS seconds,
       count(*) FILTER (WHERE alive) AS alive_seconds,
       count(*) FILTER (WHERE alive = false AND prev_alive = true) AS extinctions,
       count(*) FILTER (WHERE alive = true AND prev_alive = false) AS recoveries,
       coalesce((SELECT max(n) FROM runs WHERE runs.path = p.path), 0) AS longest_low
FROM p GROUP BY path, series, experiment, population
"""

EMPTY_POPULATIONS_CHART = _READINGS + f"""
, a AS (SELECT * FROM secs WHERE {_EXACT.format(metric='agents_count')})
, pe AS (SELECT series, experiment, second,
                count(*) FILTER (WHERE value < 10 AND NOT isnan(value)) AS n FROM a GROUP BY ALL)
SELECT series, second AS tick, CAST(trunc(round(avg(n), 9)) AS BIGINT) AS value
FROM pe GROUP BY series, second ORDER BY series, tick
"""

POPULATION_EXTINCTIONS = _READINGS + """
, a AS (SELECT * FROM secs WHERE metric = 'agents_count')
, z AS (SELECT path, series, experiment, population, min(second) FILTER (WHERE value = 0) AS first_zero,
               count(*) AS seconds FROM a GROUP BY ALL)
SELECT path, series, experiment, population, first_zero,
       CASE WHEN first_zero IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM a WHERE a.path = z.path AND a.second > z.first_zero
                         AND NOT isnan(a.value) AND a.value > 0) END AS recovered,
       seconds
FROM z
"""

FITNESS_AGENTS_ALIGNMENT = _READINGS + """
, fs AS (SELECT regexp_replace(path, '/[^/]*$', '') AS folder, second, value FROM secs WHERE metric = 'fitness')
, ag AS (SELECT regexp_replace(path, '/[^/]*$', '') AS folder, second, value FROM secs WHERE metric = 'agents_count')
SELECT coalesce(fs.folder, ag.folder) AS folder, coalesce(fs.second, ag.second) AS second,
       fs.value AS fitness, ag.value AS agents_count
FROM fs FULL OUTER JOIN ag ON fs.folder = ag.folder AND fs.second = ag.second
"""

FINAL_POPULATION_FITNESS = _READINGS + """
, k AS (SELECT * FROM secs WHERE metric = 'fitness' AND value > -10000 AND NOT isnan(value))
SELECT path, series, experiment, population, max(second) AS last_second,
       arg_max(value, second) AS last_value, min(value) AS min_value, count(*) AS kept
FROM k GROUP BY ALL
"""

METRIC_FILE_COVERAGE = _READINGS + """
, v AS (SELECT path, line_no, CAST(trim(parts[1]) AS BIGINT) AS ts FROM c WHERE reason IS NULL)
, per_ts AS (SELECT path, ts, count(*) AS n FROM v GROUP BY ALL)
, t AS (SELECT path, sum(n - 1) AS corrected, min(ts) AS first_ts, max(ts) AS last_ts,
               count(*) AS distinct_ts FROM per_ts GROUP BY path)
, o AS (SELECT path, count(*) FILTER (WHERE ts < prev) AS unordered
        FROM (SELECT path, ts, lag(ts) OVER (PARTITION BY path ORDER BY line_no) AS prev FROM v)
        GROUP BY path)
, r AS (SELECT path, count(*) AS rows, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
        FROM c GROUP BY path)
SELECT r.path, rows, rejected, CAST(coalesce(corrected, 0) AS BIGINT) AS corrected, first_ts, last_ts,
       coalesce(distinct_ts, 0) AS distinct_ts, last_ts - first_ts + 1 - distinct_ts AS gaps,
       coalesce(unordered, 0) AS unordered
FROM r LEFT JOIN t USING (path) LEFT JOIN o USING (path)
"""

# --- population monitor logs ------------------------------------------------------

_POP = r"(?s)^\d{4}-\d{2}-\d{2}\s+(\d{2}):(\d{2}):(\d{2})\.\d{3}\s+\[\w+\]\s+<\d+\.(\d+)\.\d+>\s+\[(.*)\]"
_COUNTER = r"\{(\w+),([0-9]+)\}"

_POINTS = f"""
WITH src AS (SELECT DISTINCT path, line_no, line FROM population_lines),
g AS (SELECT path, line_no, regexp_extract(line, '{_POP}', ['h', 'mi', 's', 'pop', 'payload']) AS m
      FROM src WHERE regexp_matches(line, '{_POP}')),
e AS (SELECT path, line_no, m.pop AS population,
             CAST(m.h AS BIGINT) * 3600 + CAST(m.mi AS BIGINT) * 60 + CAST(m.s AS BIGINT) AS epoch,
             m.payload AS payload FROM g),
points AS (
  SELECT path, line_no, population, k AS metric, epoch,
         CAST(regexp_extract_all(payload, '\\{{' || k || ',([0-9]+)\\}}', 1)[-1] AS DOUBLE) AS value
  FROM (SELECT *, unnest(list_distinct(regexp_extract_all(payload, '{_COUNTER}', 1))) AS k FROM e))
"""

POPULATION_POINTS = _POINTS + "SELECT path, line_no, population, metric, epoch, value FROM points\n"

POPULATION_TIMELINES = _POINTS + """
SELECT path, population, metric, list(epoch ORDER BY line_no) AS xs, list(value ORDER BY line_no) AS ys
FROM points GROUP BY path, population, metric
"""

POPULATION_ENERGY_EXPORT = _POINTS + """
SELECT path, population, line_no, metric, epoch, value FROM points WHERE metric = 'total_energy'
"""

POPULATION_COUNTER_TOTALS = _POINTS + """
SELECT path, population, count(DISTINCT line_no) AS lines,
  coalesce(sum(value) FILTER (WHERE metric = 'reproduction'), 0) AS reproduction,
  coalesce(sum(value) FILTER (WHERE metric = 'fight'), 0) AS fight,
  coalesce(sum(value) FILTER (WHERE metric = 'death'), 0) AS death,
  coalesce(sum(value) FILTER (WHERE metric = 'migration'), 0) AS migration,
  coalesce(sum(value) FILTER (WHERE metric = 'received_agents'), 0) AS received_agents,
  coalesce(sum(value) FILTER (WHERE metric = 'node_migration'), 0) AS node_migration
FROM points GROUP BY path, population
"""

POPULATION_ENERGY_STATS = _POINTS + """
SELECT path, population, arg_min(value, line_no) AS first_value, arg_max(value, line_no) AS last_value,
       min(value) AS min_value, max(value) AS max_value, count(*) AS points,
       arg_max(value, line_no) - arg_min(value, line_no) AS change
FROM points WHERE metric = 'total_energy' GROUP BY path, population
"""

POPULATION_MINUTE_ACTIVITY = _POINTS + """
SELECT path, population, CAST(epoch // 60 AS BIGINT) AS minute,
  coalesce(sum(value) FILTER (WHERE metric = 'reproduction'), 0) AS reproduction,
  coalesce(sum(value) FILTER (WHERE metric = 'fight'), 0) AS fight,
  coalesce(sum(value) FILTER (WHERE metric = 'death'), 0) AS death
FROM points WHERE metric IN ('reproduction', 'fight', 'death') GROUP BY ALL
"""

POPULATION_MIGRATION_BALANCE = _POINTS + """
, k AS (SELECT split_part(substr(path, 19), '/', 1) AS series, string_split(path, '/')[-3] AS experiment,
               metric, value FROM points)
SELECT series, experiment,
  coalesce(sum(value) FILTER (WHERE metric = 'migration'), 0) AS migrated,
  coalesce(sum(value) FILTER (WHERE metric = 'node_migration'), 0) AS node_migrated,
  coalesce(sum(value) FILTER (WHERE metric = 'received_agents'), 0) AS received,
  coalesce(sum(value) FILTER (WHERE metric = 'received_agents'), 0)
    - coalesce(sum(value) FILTER (WHERE metric = 'migration'), 0)
    - coalesce(sum(value) FILTER (WHERE metric = 'node_migration'), 0) AS balance
FROM k GROUP BY series, experiment
"""

TIMELINE_MIDNIGHT_WRAPS = _POINTS + """
, en AS (SELECT DISTINCT path, population, line_no, epoch FROM points)
, p AS (SELECT *, lag(epoch) OVER (PARTITION BY path, population ORDER BY line_no) AS prev FROM en)
SELECT path, population, count(*) AS wraps, min(line_no) AS first_wrap_line,
       arg_min(prev, line_no) AS last_epoch_before
FROM p WHERE epoch <= prev - 43200 GROUP BY path, population
"""

LOW_POPULATION_ALERTS = _POINTS + """
SELECT path, line_no, population, epoch, value FROM points WHERE metric = 'agents_count' AND value < 10
"""

# --- quality ----------------------------------------------------------------------

_LEVELS = r"""
WITH src AS (SELECT DISTINCT path, line_no, line FROM console_lines),
lv AS (SELECT path, line_no, line,
              nullif(regexp_extract(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+\[(\w+)\]', 1), '') AS level,
              strptime(nullif(regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3})', 1), ''),
                       '%Y-%m-%d %H:%M:%S.%g') AS clock
       FROM src)
"""

LOG_FILE_INVENTORY = r"""
WITH p AS (SELECT path, count(DISTINCT line_no) AS lines FROM console_lines GROUP BY path)
SELECT path, string_split(path, '/')[-1] AS file_name, split_part(substr(path, 16), '/', 1) AS series,
       string_split(path, '/')[-3] AS experiment, string_split(path, '/')[-2] AS node,
       CASE WHEN regexp_full_match(split_part(substr(path, 16), '/', 1), '\d+')
            THEN CAST(split_part(substr(path, 16), '/', 1) AS BIGINT) END AS nodes_count,
       CAST(len(string_split(substr(path, 16), '/')) - 2 AS BIGINT) AS depth, lines
FROM p
"""

LOG_LEVEL_SUMMARY = _LEVELS + """
SELECT path, count(*) AS lines, count(*) FILTER (WHERE level = 'info') AS info,
       count(*) FILTER (WHERE level = 'warning') AS warning,
       count(*) FILTER (WHERE level = 'error') AS error,
       count(*) FILTER (WHERE level NOT IN ('info', 'warning', 'error')) AS other_level,
       count(*) FILTER (WHERE level IS NULL) AS no_level,
       count(*) FILTER (WHERE contains(line, 'CRASH REPORT')) AS crash_reports
FROM lv GROUP BY path
"""

CRASH_SUMMARY = _LEVELS + """
SELECT split_part(substr(path, 16), '/', 1) AS series, string_split(path, '/')[-3] AS experiment,
       count(*) FILTER (WHERE level = 'error') AS error_lines,
       count(*) FILTER (WHERE contains(line, 'CRASH REPORT')) AS crash_reports,
       min(clock) FILTER (WHERE level = 'error') AS first_error_at
FROM lv GROUP BY ALL
"""

LATE_LINES = _LEVELS + """
, c AS (SELECT path, line_no, clock,
               max(clock) OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
        FROM lv WHERE clock IS NOT NULL)
SELECT path, line_no, clock, date_diff('millisecond', clock, latest) AS lag_ms
FROM c WHERE clock < latest
"""

REPEATED_ROWS_REPORT = """
WITH k AS (
  SELECT 'console_lines' AS table_name, path, line_no FROM console_lines
  UNION ALL SELECT 'metric_lines', path, line_no FROM metric_lines
  UNION ALL SELECT 'population_lines', path, line_no FROM population_lines),
c AS (SELECT table_name, path, line_no, count(*) AS n FROM k GROUP BY ALL HAVING count(*) > 1)
SELECT table_name, path, count(*) AS repeated_lines, sum(n - 1) AS extra_rows FROM c GROUP BY ALL
"""

LOG_MESSAGE_CATALOG = r"""
WITH src AS (SELECT DISTINCT path, line_no, line FROM console_lines WHERE NOT contains(line, '<MEASUREMENT-')),
t AS (SELECT path, split_part(line, chr(10), 1) AS message,
             regexp_extract(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') AS clock FROM src),
k AS (SELECT path, strptime(nullif(clock, ''), '%Y-%m-%d %H:%M:%S.%g') AS clock,
             regexp_replace(CASE WHEN clock = '' THEN message ELSE regexp_replace(substr(message, 24), '^\s+', '') END,
                            '[0-9]+', '#', 'g') AS template FROM t)
SELECT template, count(*) AS lines, count(DISTINCT path) AS files,
       count(DISTINCT (split_part(substr(path, 16), '/', 1), string_split(path, '/')[-3])) AS experiments,
       min(clock) AS first_at, max(clock) AS last_at
FROM k GROUP BY template
"""

EXPECTED_RUNNING_TIME = _m_of_t() + """
, r AS (SELECT series, experiment, target, max(tick) AS last_tick, min(tick) FILTER (WHERE value >= target) AS first_tick
        FROM m CROSS JOIN (VALUES (-1000.0), (-500.0), (-100.0), (-50.0)) AS t(target) GROUP BY ALL)
SELECT series, CAST(target AS DOUBLE) AS target, count(*) AS experiments, count(first_tick) AS successes,
       sum(coalesce(first_tick, last_tick)) / nullif(count(first_tick), 0) AS expected_ticks
FROM r GROUP BY ALL
"""

SERIES_RANK_TEST = _m_of_t() + """
, b AS (SELECT series, experiment, max(value) AS x FROM m GROUP BY ALL)
, n AS (SELECT series, count(*) AS n FROM b GROUP BY ALL)
, p AS (SELECT a.series AS series_a, b.series AS series_b,
               avg(CASE WHEN a.x > b.x THEN 1.0 WHEN a.x = b.x THEN 0.5 ELSE 0.0 END) AS superiority
        FROM b AS a JOIN b ON a.series < b.series GROUP BY ALL)
, same AS (SELECT series_a, series_b, x, count(*) AS t FROM p JOIN b ON b.series IN (series_a, series_b) GROUP BY ALL)
, t AS (SELECT series_a, series_b, sum(t * t * t - t) AS ties FROM same GROUP BY ALL)
, s AS (SELECT p.*, a.n AS n_a, b.n AS n_b, ties, a.n + b.n AS n
        FROM p JOIN t USING (series_a, series_b) JOIN n AS a ON a.series = series_a JOIN n AS b ON b.series = series_b)
, z AS (SELECT *, (superiority - 0.5) * n_a * n_b / nullif(sqrt(n_a * n_b / 12 * (n + 1 - ties / (n * (n - 1)))), 0) AS z FROM s)
SELECT series_a, series_b, n_a, n_b, superiority, z, z > 1.96 OR z < -1.96 AS significant FROM z
"""

METRIC_LOAD_CHECK = _READINGS + f"""
, r AS (SELECT *, split_part(substr(path, 19), '/', 1) AS series, string_split(path, '/')[-1] AS metric
        FROM c WHERE {_EXACT.format(metric='[^/]+')})
SELECT series, metric, count(DISTINCT path) AS files, count(*) AS rows, count(reason) AS bad_rows,
       min(path) FILTER (WHERE reason IS NOT NULL) AS first_bad_path,
       arg_min(line_no, (path, line_no)) FILTER (WHERE reason IS NOT NULL) AS first_bad_line_no, count(reason) = 0 AS accepted
FROM r GROUP BY series, metric
"""

_ISLANDS = entries_ctes("path LIKE '/data/evo/islands/%/console.log'", "i_", "island_lines")

MIGRATION_FLOW = f"""
WITH {_ISLANDS}, e AS (
  SELECT string_split(path, '/') AS parts, origin, tick, {metric('migration')} AS near,
         {metric('node_migration')} AS far, {metric('received_agents')} AS got FROM i_ent)
SELECT parts[5] AS series, parts[6] AS experiment, parts[7] AS host, parts[8] AS node, origin, tick,
       sum(coalesce(near, 0) + coalesce(far, 0)) AS sent, sum(coalesce(got, 0)) AS received,
       sum(coalesce(got, 0)) - sum(coalesce(near, 0) + coalesce(far, 0)) AS net
FROM e WHERE len(parts) = 9 AND coalesce(near, far, got) IS NOT NULL GROUP BY ALL
"""

POPULATION_LOG_CHECK = _READINGS + f"""
, {_ISLANDS}
, file AS (SELECT path, timestamp, value FROM latest WHERE path LIKE '%/agents_count' AND isfinite(value))
, e AS (SELECT path AS log_path, origin, line_no, {metric('agents_count')} AS value,
               CAST(floor(epoch(try_strptime(clock_text, '%Y-%m-%d %H:%M:%S.%g'))) AS BIGINT) AS timestamp FROM i_ent)
, log AS (SELECT i.folder || '/agents_count' AS path, timestamp, arg_max(value, line_no) AS value
          FROM e JOIN population_islands AS i USING (log_path, origin)
          WHERE value IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL)
, compared AS (SELECT file.path, count(*) AS file_seconds, count(log.value) AS shared,
               count(*) FILTER (WHERE log.value <> file.value) AS differing, max(abs(log.value - file.value)) AS max_difference
        FROM file LEFT JOIN log USING (path, timestamp) GROUP BY file.path)
SELECT path, path IN (SELECT folder || '/agents_count' FROM population_islands) AS mapped, file_seconds,
       (SELECT count(*) FROM log WHERE log.path = compared.path) AS log_seconds, shared, differing, max_difference
FROM compared
"""

# name -> SQL, for the jobs whose result the SQL states exactly
_CLOCK = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}"
_CLOCKED = f"try_cast(regexp_extract(line, '^({_CLOCK})', 1) AS TIMESTAMP)"
_FOLDER = "regexp_replace(path, '/[^/]*$', '')"
_FOLDER_KEYS = """split_part(substr(folder, 16), '/', 1) AS series, string_split(folder, '/')[-2] AS experiment,
       string_split(folder, '/')[-1] AS node"""

EXPERIMENT_CHART_POINTS = _m_of_t() + """
, e AS (SELECT series, experiment, min(tick) AS f, max(tick) AS l, count(*) AS points FROM m GROUP BY ALL)
, c AS (SELECT m.*, points, (tick - f) * 100 // (l - f + 1) AS col FROM m JOIN e USING (series, experiment))
, r AS (SELECT *, row_number() OVER (PARTITION BY series, experiment, col ORDER BY tick) AS a,
               row_number() OVER (PARTITION BY series, experiment, col ORDER BY tick DESC) AS b,
               row_number() OVER (PARTITION BY series, experiment, col ORDER BY value, tick) AS lo,
               row_number() OVER (PARTITION BY series, experiment, col ORDER BY value DESC, tick) AS hi FROM c)
SELECT series, experiment, list(tick ORDER BY tick) AS xs, list(value ORDER BY tick) AS ys, max(points) AS points
FROM r WHERE a = 1 OR b = 1 OR lo = 1 OR hi = 1 GROUP BY series, experiment
"""

TARGET_PROFILE = _m_of_t() + """
, t AS (SELECT unnest([-1000.0, -500.0, -100.0, -50.0]) AS target)
, h AS (SELECT series, experiment, target, min(tick) FILTER (WHERE value >= target) AS hit FROM m, t GROUP BY ALL)
, k AS (SELECT DISTINCT series, tick FROM m)
SELECT k.series, k.tick, count(*) AS pairs, count(*) FILTER (WHERE hit <= k.tick) AS reached,
       count(*) FILTER (WHERE hit <= k.tick) / count(*) AS share
FROM k JOIN h ON h.series = k.series GROUP BY k.series, k.tick
"""

_TOTALS = f"""count(*) AS entries, coalesce(sum({metric('reproduction')}), 0) AS reproduction,
       avg({metric('total_energy')}) AS mean_energy, max({metric('best_fitness')}) AS best FROM ent"""
MEASUREMENT_TOTALS = entries_cte() + f"""
SELECT 'all' AS level, NULL AS series, NULL AS experiment, NULL AS node, NULL AS origin, {_TOTALS} HAVING count(*) > 0
UNION ALL SELECT 'series', series, NULL, NULL, NULL, {_TOTALS} GROUP BY series
UNION ALL SELECT 'experiment', series, experiment, NULL, NULL, {_TOTALS} GROUP BY series, experiment
UNION ALL SELECT 'node', series, experiment, node, NULL, {_TOTALS} GROUP BY series, experiment, node
UNION ALL SELECT 'island', series, experiment, node, origin, {_TOTALS} GROUP BY series, experiment, node, origin
"""

REPRODUCTION_CURVE = entries_cte() + f"""
, r AS (SELECT series, experiment, tick, sum({metric('reproduction')}) AS v FROM ent GROUP BY series, experiment, tick)
SELECT series, tick, avg(v) AS value FROM r WHERE v IS NOT NULL GROUP BY series, tick
"""

NODE_ACTIVITY_SESSIONS = f"""
WITH l AS (SELECT DISTINCT path, line_no, {_FOLDER} AS folder, {_CLOCKED} AS c FROM console_lines),
p AS (SELECT folder, c, lag(c) OVER (PARTITION BY folder ORDER BY c, path, line_no) AS b, path, line_no FROM l WHERE c IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN b IS NULL OR epoch_ms(c) - epoch_ms(b) >= 60000 THEN 1 ELSE 0 END)
             OVER (PARTITION BY folder ORDER BY c, path, line_no) AS k FROM p),
w AS (SELECT folder, k, min(c) AS start_at, max(c) AS end_at, count(*) AS lines FROM s GROUP BY folder, k)
SELECT folder, {_FOLDER_KEYS}, start_at, end_at, lines,
       epoch_ms(start_at) - epoch_ms(lag(end_at) OVER (PARTITION BY folder ORDER BY k)) AS silent_ms FROM w
"""

ISLAND_LAG = entries_cte(WITH_ROTATED) + f"""
, e AS (SELECT {_FOLDER} AS folder, regexp_replace(path, '/[^/]*/[^/]*$', '') AS run, origin, tick, {_CLOCKED} AS c FROM ent)
, k AS (SELECT *, date_trunc('minute', c) AS minute FROM e WHERE c IS NOT NULL)
, i AS (SELECT run, folder, origin, min(minute) AS since FROM k GROUP BY ALL)
, u AS (SELECT run, max(minute) AS until FROM k GROUP BY run)
, grid AS (SELECT run, folder, origin, unnest(generate_series(since, until, INTERVAL 1 MINUTE)) AS minute FROM i JOIN u USING (run))
, v AS (SELECT folder, origin, minute, arg_max(tick, (c, tick)) AS tick FROM k GROUP BY ALL)
, t AS (SELECT grid.run, grid.folder, grid.origin, grid.minute, arg_max(v.tick, v.minute) AS tick
        FROM grid JOIN v ON v.folder = grid.folder AND v.origin = grid.origin AND v.minute <= grid.minute GROUP BY ALL)
, z AS (SELECT *, max(tick) OVER (PARTITION BY run, minute) AS fastest FROM t)
SELECT folder, {_FOLDER_KEYS}, origin, minute, tick, fastest, fastest - tick AS lag FROM z
"""

ERROR_POPULATION_CONTEXT = _READINGS + f"""
, a AS (SELECT regexp_replace(path, '/[^/]*$', '') AS folder, timestamp AS s, value FROM latest
        WHERE metric = 'agents_count' AND NOT isnan(value) AND NOT isinf(value))
, l AS (SELECT DISTINCT path, line_no, {_CLOCKED} AS clock,
               regexp_extract(line, '^{_CLOCK}\\s+\\[error\\]\\s+(<\\d+\\.\\d+\\.\\d+>)(\\s|$)', 1) AS origin FROM island_lines)
, e AS (SELECT l.*, folder, epoch_ms(clock) // 1000 AS s FROM l LEFT JOIN population_islands AS p
        ON p.log_path = l.path AND p.origin = l.origin WHERE l.origin <> '' AND clock IS NOT NULL)
SELECT e.path, e.line_no, e.clock, e.origin, e.folder, arg_max(a.value, a.s) AS agents_count, e.s - max(a.s) AS age
FROM e LEFT JOIN a ON a.folder = e.folder AND a.s <= e.s GROUP BY e.path, e.line_no, e.clock, e.origin, e.folder, e.s
"""

BY_JOB: dict[str, str] = {
    "experiment_chart_points": EXPERIMENT_CHART_POINTS,
    "target_profile": TARGET_PROFILE,
    "measurement_totals": MEASUREMENT_TOTALS,
    "sql_metric_curve": REPRODUCTION_CURVE,
    "node_activity_sessions": NODE_ACTIVITY_SESSIONS,
    "island_lag": ISLAND_LAG,
    "error_population_context": ERROR_POPULATION_CONTEXT,
    "best_fitness_chart": BEST_FITNESS_CHART,
    "log_message_catalog": LOG_MESSAGE_CATALOG,
    "expected_running_time": EXPECTED_RUNNING_TIME,
    "series_rank_test": SERIES_RANK_TEST,
    "metric_load_check": METRIC_LOAD_CHECK,
    "migration_flow": MIGRATION_FLOW,
    "population_log_check": POPULATION_LOG_CHECK,
    "rotated_logs_best_fitness_curve": ROTATED_LOGS_BEST_FITNESS_CURVE,
    "best_fitness_pooled_chart": BEST_FITNESS_POOLED_CHART,
    "energy_pooled_chart": ENERGY_POOLED_CHART,
    "energy_curve": ENERGY_CURVE,
    "chart_series": CHART_SERIES,
    "reproduction_throughput_chart": REPRODUCTION_THROUGHPUT_CHART,
    "experiment_throughput": EXPERIMENT_THROUGHPUT,
    "node_throughput": NODE_THROUGHPUT,
    "scaling_efficiency": SCALING_EFFICIENCY,
    "throughput_rejects": THROUGHPUT_REJECTS,
    "measurement_entries": MEASUREMENT_ENTRIES,
    "console_rejects": CONSOLE_REJECTS,
    "rotated_log_entries": ROTATED_LOG_ENTRIES,
    "metric_samples": METRIC_SAMPLES,
    "experiment_tick_stats": EXPERIMENT_TICK_STATS,
    "island_best_fitness_curves": ISLAND_BEST_FITNESS_CURVES,
    "energy_fitness_correlation": ENERGY_FITNESS_CORRELATION,
    "measurement_clock_skew": MEASUREMENT_CLOCK_SKEW,
    "long_run_hourly_summary": LONG_RUN_HOURLY_SUMMARY,
    "experiment_summary": EXPERIMENT_SUMMARY,
    "time_to_target": TIME_TO_TARGET,
    "search_efficiency": SEARCH_EFFICIENCY,
    "running_best_fitness_curve": RUNNING_BEST_FITNESS_CURVE,
    "best_fitness_spread": BEST_FITNESS_SPREAD,
    "fitness_plateaus": FITNESS_PLATEAUS,
    "metric_name_catalog": METRIC_NAME_CATALOG,
    "metric_readings": METRIC_READINGS,
    "metric_rejects": METRIC_REJECTS,
    "metric_readings_upsert": METRIC_READINGS_UPSERT,
    "metric_file_seconds": METRIC_FILE_SECONDS,
    "min_fitness_chart": MIN_FITNESS_CHART,
    "agents_count_panel": AGENTS_COUNT_PANEL,
    "agents_count_min": AGENTS_COUNT_MIN,
    "agents_count_max": AGENTS_COUNT_MAX,
    "agents_count_avg": AGENTS_COUNT_AVG,
    "agents_count_total": AGENTS_COUNT_TOTAL,
    "empty_populations_chart": EMPTY_POPULATIONS_CHART,
    "agents_count_rejects": AGENTS_COUNT_REJECTS,
    "population_lifetime_summary": POPULATION_LIFETIME_SUMMARY,
    "population_extinctions": POPULATION_EXTINCTIONS,
    "fitness_agents_alignment": FITNESS_AGENTS_ALIGNMENT,
    "final_population_fitness": FINAL_POPULATION_FITNESS,
    "metric_file_coverage": METRIC_FILE_COVERAGE,
    "population_points": POPULATION_POINTS,
    "population_timelines": POPULATION_TIMELINES,
    "population_energy_export": POPULATION_ENERGY_EXPORT,
    "population_counter_totals": POPULATION_COUNTER_TOTALS,
    "population_energy_stats": POPULATION_ENERGY_STATS,
    "population_minute_activity": POPULATION_MINUTE_ACTIVITY,
    "population_migration_balance": POPULATION_MIGRATION_BALANCE,
    "timeline_midnight_wraps": TIMELINE_MIDNIGHT_WRAPS,
    "log_file_inventory": LOG_FILE_INVENTORY,
    "log_level_summary": LOG_LEVEL_SUMMARY,
    "crash_summary": CRASH_SUMMARY,
    "late_lines": LATE_LINES,
    "repeated_rows_report": REPEATED_ROWS_REPORT,
}

REPRODUCTION_PER_MINUTE = entries_cte() + f"""
SELECT series, experiment,
       date_trunc('minute', strptime(clock_text, '%Y-%m-%d %H:%M:%S.%g')) AS window_start,
       sum(v) AS reproduction, count(*) AS entries
FROM (SELECT *, {metric('reproduction')} AS v FROM ent) WHERE v IS NOT NULL
GROUP BY ALL
"""

EXPERIMENT_PROGRESS = entries_cte() + f"""
, e AS (SELECT *, {metric('best_fitness')} AS v FROM ent)
, last AS (SELECT series, experiment, max(tick) AS latest_tick, count(*) AS entries FROM e GROUP BY ALL)
SELECT series, experiment, latest_tick,
       (SELECT max(v) FROM e WHERE e.series = last.series AND e.experiment = last.experiment
                               AND e.tick = last.latest_tick) AS best_at_latest,
       entries
FROM last
"""

BY_JOB["series_comparison"] = SERIES_COMPARISON

# streaming jobs: the table after all input arrived
BY_STREAM_JOB: dict[str, str] = {
    "entries_stream_ingest": MEASUREMENT_ENTRIES,
    "streaming_best_fitness_curve": BEST_FITNESS_CHART,
    "streaming_reproduction_per_minute": REPRODUCTION_PER_MINUTE,
    "streaming_low_population_alerts": LOW_POPULATION_ALERTS,
    "streaming_experiment_progress": EXPERIMENT_PROGRESS,
}
