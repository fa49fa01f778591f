"""Reference SQL for the dashboard queries, written for DuckDB.

Each constant states what one query returns with its default parameters,
over the wide tables registered as views named `confirmed_wide` and
`deaths_wide`. They are independent restatements used to test the Spark
plans, not part of them. Dated queries use as-of 2024-03-05, the day after
the feed's last day.
"""

from __future__ import annotations

# The case facts: each wide row unpivoted over its day columns, nulls kept.
CASE_FACTS = """
facts AS (
  SELECT CAST(strptime(substr(day, 3), '%Y_%m_%d') AS DATE) AS date,
         coalesce(country_region, '') AS country, coalesce(province_state, '') AS province,
         'confirmed' AS outcome, CAST(lat AS DOUBLE) AS lat, CAST(long AS DOUBLE) AS lon,
         CAST(cases AS BIGINT) AS cases
  FROM confirmed_wide UNPIVOT INCLUDE NULLS (cases FOR day IN (COLUMNS('^d_')))
  UNION ALL
  SELECT CAST(strptime(substr(day, 3), '%Y_%m_%d') AS DATE),
         coalesce(country_region, ''), coalesce(province_state, ''),
         'deaths', CAST(lat AS DOUBLE), CAST(long AS DOUBLE), CAST(cases AS BIGINT)
  FROM deaths_wide UNPIVOT INCLUDE NULLS (cases FOR day IN (COLUMNS('^d_')))
)"""

LATEST = "latest AS (SELECT * FROM facts WHERE date = (SELECT max(date) FROM facts))"


def with_facts(body: str, *ctes: str) -> str:
    """A full statement: the fact CTE, extra CTEs, then the body."""
    return "WITH " + ",\n".join([CASE_FACTS, *ctes]) + "\n" + body


def strict(value: str = "cases", where: str | None = None) -> str:
    """Strict sum: null if any contributing value is null or none exist."""
    if where is None:
        return f"CASE WHEN count(*) = count({value}) THEN CAST(sum({value}) AS BIGINT) END"
    return (f"CASE WHEN count(*) FILTER (WHERE {where}) > 0 AND count(*) FILTER (WHERE {where}) "
            f"= count({value}) FILTER (WHERE {where}) "
            f"THEN CAST(sum({value}) FILTER (WHERE {where}) AS BIGINT) END")


def skip(value: str = "cases", where: str | None = None) -> str:
    """Null-skipping sum, 0 when nothing is left."""
    f = "" if where is None else f" FILTER (WHERE {where})"
    return f"CAST(coalesce(sum({value}){f}, 0) AS BIGINT)"


def percent(ratio: str) -> str:
    return f"printf('%.2f', round_even(({ratio}) * 10000, 0) / 100) || '%'"


def ratio(deaths: str, confirmed: str) -> str:
    return f"CAST({deaths} AS DOUBLE) / nullif({confirmed}, 0)"


def thousands(x: str) -> str:
    return f"format('{{:,}}', {x})"


LOAD_CASES = with_facts("SELECT date, country, province, outcome, lat, lon, cases FROM facts")

LATEST_SNAPSHOT = with_facts("SELECT * FROM latest", LATEST)

PREVIOUS_DAY_SNAPSHOT = with_facts("SELECT * FROM facts WHERE date = DATE '2024-03-04'")

COUNTRY_SERIES = with_facts(f"""
SELECT country, date, {strict()} AS total_cases
FROM facts WHERE country = 'Mirovia' AND outcome = 'confirmed'
GROUP BY country, date ORDER BY date""")

COUNTRY_PROFILE = with_facts(f"""
SELECT date, {strict()} AS total_cases, strftime(date, '%b') AS month
FROM facts WHERE country = 'Mirovia' AND outcome = 'confirmed'
  AND date >= (SELECT min(date) FROM facts) + INTERVAL 15 DAY
GROUP BY date ORDER BY date""")

_CROSS = (f"{strict(where="outcome = 'confirmed'")} AS confirmed, "
          f"{strict(where="outcome = 'deaths'")} AS deaths")

LATEST_TOTALS = with_facts(f"SELECT country, {_CROSS} FROM latest GROUP BY country ORDER BY country",
                           LATEST)

LATEST_TOTALS_SEARCH = LATEST_TOTALS

LATEST_TOTALS_PAGE = with_facts(f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY country) AS INTEGER) AS position, country, confirmed, deaths
  FROM (SELECT country, {_CROSS} FROM latest GROUP BY country) t
) p WHERE position BETWEEN 1 AND 8 ORDER BY position""", LATEST)

ALL_DATES_TOTALS = with_facts("""
SELECT country,
       lpad(c, (SELECT max(length(c)) FROM fmt)::INTEGER, ' ') AS confirmed,
       lpad(d, (SELECT max(length(d)) FROM fmt)::INTEGER, ' ') AS deaths
FROM fmt ORDER BY country""",
    f"sums AS (SELECT country, {_CROSS} FROM facts GROUP BY country)",
    f"fmt AS (SELECT country, {thousands('confirmed')} AS c, {thousands('deaths')} AS d FROM sums)")

BUBBLE_POINTS = with_facts("""
SELECT country, province, lat, lon, cases,
       'Country:  ' || country || ' <br /> Province/State :  ' || province AS tooltip,
       CASE WHEN cases IS NOT NULL THEN 1 + 7 * sqrt(
         CASE WHEN (SELECT max(cases) FROM pts) = (SELECT min(cases) FROM pts) THEN 0.5
              ELSE CAST(cases - (SELECT min(cases) FROM pts) AS DOUBLE)
                   / ((SELECT max(cases) FROM pts) - (SELECT min(cases) FROM pts)) END) END AS size
FROM pts""",
    f"""pts AS (SELECT country, province, lat, lon, {strict()} AS cases FROM facts
WHERE date = DATE '2024-03-04' AND outcome = 'confirmed' GROUP BY country, province, lat, lon)""")

MARKER_LAYERS = with_facts("""
SELECT country, province, lat, lon, outcome, cases, ln(cases) AS log_cases,
       CASE outcome WHEN 'confirmed' THEN 'green' WHEN 'deaths' THEN 'red' END AS colour,
       {'outcome': outcome, 'cases': cases, 'country': country, 'province': province} AS popup,
       outcome AS layer
FROM (SELECT country, province, lat, lon, outcome, CAST(sum(cases) AS BIGINT) AS cases
      FROM latest WHERE cases > 0 GROUP BY country, province, lat, lon, outcome) m""", LATEST)

MARKER_LAYER_SUMMARY = with_facts("""
SELECT outcome AS layer, count(*) AS markers, CAST(sum(cases) AS BIGINT) AS cases
FROM (SELECT country, province, lat, lon, outcome, sum(cases) AS cases
      FROM latest WHERE cases > 0 GROUP BY country, province, lat, lon, outcome) m
GROUP BY outcome""", LATEST)

_TOTALS = (f"{skip(where="outcome = 'confirmed'")} AS confirmed, "
           f"{skip(where="outcome = 'deaths'")} AS deaths")

GLOBAL_OUTCOMES = with_facts(f"""
SELECT {thousands('confirmed')} AS total_confirmed, {thousands('deaths')} AS total_deaths,
       {percent(ratio('deaths', 'confirmed'))} AS percentage
FROM (SELECT {_TOTALS} FROM latest) t""", LATEST)

COUNTRY_OUTCOMES = with_facts(f"""
SELECT {thousands('confirmed')} AS total_confirmed, {thousands('deaths')} AS total_deaths,
       {percent(ratio('deaths', 'confirmed'))} AS percentage, country
FROM (SELECT country, {_TOTALS} FROM mine WHERE date = (SELECT max(date) FROM mine)
      GROUP BY country) t""", "mine AS (SELECT * FROM facts WHERE country = 'Mirovia')")

_COUNTRY_LATEST = ("clatest AS (SELECT f.* FROM facts f JOIN (SELECT country, max(date) AS d "
                   "FROM facts GROUP BY country) m ON f.country = m.country AND f.date = m.d)")

COUNTRY_OUTCOMES_ALL = with_facts(f"""
SELECT country, confirmed, deaths, {ratio('deaths', 'confirmed')} AS ratio,
       {percent(ratio('deaths', 'confirmed'))} AS percentage
FROM (SELECT country, {_TOTALS} FROM clatest GROUP BY country) t""", _COUNTRY_LATEST)

_WORLD = (f"world AS (SELECT {thousands('confirmed')} AS gc, {thousands('deaths')} AS gd, "
          f"coalesce({percent(ratio('deaths', 'confirmed'))}, 'NA') AS gp "
          f"FROM (SELECT {_TOTALS} FROM latest) t)")

_TEXT = ("'Worldwide there are ' || gc || ' confirmed cases and ' || gd || ' deaths, a death rate of ' "
         "|| gp || '. In ' || c.country || ' there are ' || cc || ' confirmed cases and ' || cd "
         "|| ' deaths, a death rate of ' || cp || '.'")

HIGHLIGHTS = with_facts(f"""
SELECT c.country, {_TEXT} AS text
FROM (SELECT country, {thousands('confirmed')} AS cc, {thousands('deaths')} AS cd,
             coalesce({percent(ratio('deaths', 'confirmed'))}, 'NA') AS cp
      FROM (SELECT country, {_TOTALS} FROM mine WHERE date = (SELECT max(date) FROM mine)
            GROUP BY country) t) c, world""",
    LATEST, _WORLD, "mine AS (SELECT * FROM facts WHERE country = 'Mirovia')")

HIGHLIGHTS_ALL = with_facts(f"""
SELECT c.country, {_TEXT} AS text
FROM (SELECT country, {thousands('confirmed')} AS cc, {thousands('deaths')} AS cd,
             coalesce({percent(ratio('deaths', 'confirmed'))}, 'NA') AS cp
      FROM (SELECT country, {_TOTALS} FROM clatest GROUP BY country) t) c, world""",
    LATEST, _WORLD, _COUNTRY_LATEST)

FILTER_OPTIONS = with_facts("""
SELECT DISTINCT 'country' AS field, country AS value FROM facts
UNION ALL SELECT DISTINCT 'outcome', outcome FROM facts
UNION ALL SELECT 'first_date', strftime(min(date), '%Y-%m-%d') FROM facts
UNION ALL SELECT 'last_date', strftime(max(date), '%Y-%m-%d') FROM facts""")

FEED_FRESHNESS = with_facts("""
SELECT f.outcome, f.date AS last_date, count(f.cases) AS filled,
       CAST(DATE '2024-03-04' - f.date AS INTEGER) AS days_behind
FROM facts f JOIN (SELECT outcome, max(date) AS d FROM facts GROUP BY outcome) m
  ON f.outcome = m.outcome AND f.date = m.d
GROUP BY f.outcome, f.date""")

SUM_BY_COUNTRY_DATE = with_facts(f"""
SELECT country, outcome, date, {strict()} AS total_cases FROM facts GROUP BY country, outcome, date""")

SUM_BY_COUNTRY_OUTCOME = with_facts(f"""
SELECT country, outcome, {strict()} AS total_cases FROM facts GROUP BY country, outcome""")

SUM_BY_LOCATION = with_facts(f"""
SELECT country, province, lat, lon, outcome, {strict()} AS cases, count(*) AS n_rows
FROM latest GROUP BY country, province, lat, lon, outcome""", LATEST)

DAILY_CROSS_TAB = with_facts(f"SELECT country, date, {_CROSS} FROM facts GROUP BY country, date")

GLOBAL_DAILY_TOTALS = with_facts(f"""
SELECT date, outcome, {skip()} AS total, count(*) AS places, count(*) - count(cases) AS null_cells
FROM facts GROUP BY date, outcome""")

GLOBAL_RATE_BY_DATE = with_facts(f"""
SELECT date, confirmed, deaths, {ratio('deaths', 'confirmed')} AS ratio,
       {percent(ratio('deaths', 'confirmed'))} AS percentage
FROM (SELECT date, {_TOTALS} FROM facts GROUP BY date) t""")

# Identifier columns of every wide row, with the outcome of its table.
_KEYS = """keys AS (
  SELECT 'confirmed' AS outcome, coalesce(country_region, '') AS country,
         coalesce(province_state, '') AS province, lat, long AS lon FROM confirmed_wide
  UNION ALL
  SELECT 'deaths', coalesce(country_region, ''), coalesce(province_state, ''), lat, long
  FROM deaths_wide)"""

WIDE_HEADER_CHECK = """
WITH cols AS (
  SELECT CASE table_name WHEN 'confirmed_wide' THEN 'confirmed' ELSE 'deaths' END AS outcome,
         CAST(column_index AS INTEGER) AS position, column_name AS raw_name,
         replace(replace(lower(column_name), '.', '/'), '_', '/') AS idkey
  FROM duckdb_columns() WHERE table_name IN ('confirmed_wide', 'deaths_wide')
), parsed AS (
  SELECT *,
    CASE idkey WHEN 'province/state' THEN 'province' WHEN 'country/region' THEN 'country'
               WHEN 'lat' THEN 'lat' WHEN 'long' THEN 'lon' END AS id_name,
    CASE WHEN regexp_full_match(raw_name, 'd_[0-9]{4}_[0-9]{2}_[0-9]{2}')
           THEN CAST(try_strptime(substr(raw_name, 3), '%Y_%m_%d') AS DATE)
         WHEN regexp_full_match(raw_name, 'X?[0-9]{1,2}[/.][0-9]{1,2}[/.][0-9]{2}')
           THEN CAST(try_strptime(
             '20' || regexp_extract(raw_name, '([0-9]+)[/.]([0-9]+)[/.]([0-9]+)', 3) || '-' ||
             regexp_extract(raw_name, '([0-9]+)[/.]([0-9]+)[/.]([0-9]+)', 1) || '-' ||
             regexp_extract(raw_name, '([0-9]+)[/.]([0-9]+)[/.]([0-9]+)', 2), '%Y-%m-%d') AS DATE)
    END AS day
  FROM cols)
SELECT outcome, position, raw_name,
       CASE WHEN id_name IS NOT NULL THEN 'id' WHEN day IS NOT NULL THEN 'day' ELSE 'bad' END AS kind,
       CASE WHEN id_name IS NOT NULL THEN id_name ELSE strftime(day, '%Y-%m-%d') END AS name,
       CASE WHEN id_name IS NULL THEN day END AS date
FROM parsed"""

_COVERAGE = """
SELECT '{outcome}' AS outcome,
       (SELECT count(*) FROM {table}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT coalesce(country_region, ''), coalesce(province_state, '')
                              FROM {table})) AS places,
       (SELECT count(DISTINCT coalesce(country_region, '')) FROM {table}) AS countries,
       (SELECT CAST(count(*) AS INTEGER) FROM duckdb_columns()
         WHERE table_name = '{table}' AND column_name LIKE 'd\\_%' ESCAPE '\\') AS day_columns,
       (SELECT min(date) FROM cells) AS first_date, (SELECT max(date) FROM cells) AS last_date,
       (SELECT count(*) - count(cases) FROM cells) AS null_cells,
       (SELECT count(*) FILTER (WHERE cases < 0) FROM cells) AS negative_cells
FROM (SELECT 1) one"""

COVERAGE_BY_OUTCOME = with_facts(
    "SELECT * FROM (" + _COVERAGE.format(outcome="confirmed", table="confirmed_wide").replace(
        "FROM cells", "FROM facts WHERE outcome = 'confirmed'") + ") c UNION ALL SELECT * FROM (" +
    _COVERAGE.format(outcome="deaths", table="deaths_wide").replace(
        "FROM cells", "FROM facts WHERE outcome = 'deaths'") + ") d")

LOCATION_CATALOG = f"""
WITH {_KEYS},
pairs AS (
  SELECT country, province,
         count(*) FILTER (WHERE outcome = 'confirmed') AS confirmed_rows,
         count(*) FILTER (WHERE outcome = 'deaths') AS deaths_rows,
         count(DISTINCT coalesce(CAST(lat AS VARCHAR), 'null') || '|' ||
                        coalesce(CAST(lon AS VARCHAR), 'null')) AS coordinate_pairs,
         min(lat) AS any_lat, min(lon) AS any_lon
  FROM keys GROUP BY country, province)
SELECT country, province, confirmed_rows, deaths_rows, coordinate_pairs,
       CASE WHEN coordinate_pairs = 1 THEN any_lat END AS lat,
       CASE WHEN coordinate_pairs = 1 THEN any_lon END AS lon
FROM pairs"""

UNMATCHED_LOCATIONS = f"""
WITH {_KEYS}
SELECT country, province, min(outcome) AS present_in
FROM (SELECT DISTINCT outcome, country, province FROM keys) k
GROUP BY country, province HAVING count(*) = 1"""

_DUPLICATES = """
SELECT '{outcome}' AS outcome, country, province, CAST(sum(n) AS BIGINT) AS rows,
       count(*) AS distinct_rows
FROM (SELECT coalesce(country_region, '') AS country, coalesce(province_state, '') AS province, n
      FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) w) g
GROUP BY country, province HAVING sum(n) >= 2"""

DUPLICATE_LOCATIONS = ("SELECT * FROM (" + _DUPLICATES.format(outcome="confirmed", table="confirmed_wide")
                       + ") c UNION ALL SELECT * FROM ("
                       + _DUPLICATES.format(outcome="deaths", table="deaths_wide") + ") d")

NAME_VARIANTS = f"""
WITH {_KEYS},
raw AS (
  SELECT DISTINCT 'country' AS field, country AS raw FROM keys
  UNION SELECT DISTINCT 'province', province FROM keys WHERE province <> ''),
named AS (
  SELECT field, raw, trim(regexp_replace(lower(nfc_normalize(raw)), '\\s+', ' ', 'g')) AS normalized
  FROM raw)
SELECT field, normalized, raw FROM named
WHERE (field, normalized) IN (SELECT field, normalized FROM named GROUP BY ALL HAVING count(*) >= 2)"""

DOWNWARD_CORRECTIONS = with_facts("""
SELECT outcome, country, province, lat, lon, date, cases, previous_cases
FROM (SELECT *, lag(cases) OVER w AS previous_cases, lag(date) OVER w AS previous_date FROM daily
      WINDOW w AS (PARTITION BY outcome, country, province, lat, lon ORDER BY date)) s
WHERE previous_date = date - 1 AND cases < previous_cases""",
    f"""daily AS (SELECT outcome, country, province, lat, lon, date, {strict()} AS cases
FROM facts GROUP BY outcome, country, province, lat, lon, date)""")

QUARANTINE_CELLS = with_facts("""
SELECT *, CASE WHEN cases IS NULL THEN 'missing' ELSE 'negative' END AS reason
FROM facts WHERE cases IS NULL OR cases < 0""")

# Winners of the corrections feed: newest release, then greatest id, per cell.
_WINNERS = """revs AS (
  SELECT DISTINCT revision_id, released_at, outcome, country_region AS country,
         coalesce(province_state, '') AS province, report_date, cases FROM case_revisions),
winners AS (
  SELECT outcome, country, province, report_date, cases, released_at, revision_id, revisions
  FROM (SELECT *, row_number() OVER (PARTITION BY outcome, country, province, report_date
                                     ORDER BY released_at DESC, revision_id DESC) AS rn,
               count(*) OVER (PARTITION BY outcome, country, province, report_date) AS revisions
        FROM revs) r WHERE rn = 1)"""

_MERGED = """merged AS (
  SELECT f.date, f.country, f.province, f.outcome, f.lat, f.lon,
         CASE WHEN w.outcome IS NOT NULL THEN w.cases ELSE f.cases END AS cases
  FROM facts f LEFT JOIN winners w ON f.outcome = w.outcome AND f.country = w.country
       AND f.province = w.province AND f.date = w.report_date
  UNION ALL
  SELECT report_date, country, province, outcome, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), cases
  FROM orphans)"""

_ORPHANS = """orphans AS (
  SELECT * FROM winners w WHERE NOT EXISTS (
    SELECT 1 FROM facts f WHERE f.outcome = w.outcome AND f.country = w.country
      AND f.province = w.province AND f.date = w.report_date))"""

LATEST_REVISION_PER_KEY = f"WITH {_WINNERS} SELECT * FROM winners"

REVISION_TIES = f"""
WITH {_WINNERS.split(',' + chr(10) + 'winners AS')[0]},
newest AS (SELECT outcome, country, province, report_date, max(released_at) AS released_at
           FROM revs GROUP BY ALL)
SELECT r.outcome, r.country, r.province, r.report_date, r.released_at,
       count(*) AS revisions,
       count(DISTINCT r.cases) + max(CASE WHEN r.cases IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       max(r.revision_id) AS winner_id
FROM revs r JOIN newest n USING (outcome, country, province, report_date, released_at)
GROUP BY r.outcome, r.country, r.province, r.report_date, r.released_at
HAVING count(*) >= 2"""

REVISION_LAG_PROFILE = """
SELECT outcome, CAST(CAST(released_at AS DATE) - report_date AS INTEGER) AS lag_days,
       count(DISTINCT revision_id) AS revisions
FROM case_revisions GROUP BY ALL"""

REVISION_VOLUME_BY_DAY = """
SELECT CAST(released_at AS DATE) AS release_date, outcome, count(DISTINCT revision_id) AS revisions,
       count(DISTINCT (country_region, coalesce(province_state, ''), report_date)) AS cells,
       min(report_date) AS oldest_report_date
FROM case_revisions GROUP BY ALL"""

ORPHAN_REVISIONS = with_facts("SELECT * FROM orphans", _WINNERS, _ORPHANS)

APPLY_REVISIONS = with_facts("SELECT * FROM merged", _WINNERS, _ORPHANS, _MERGED)

REVISED_LATEST_TOTALS = with_facts(
    f"SELECT country, {_CROSS} FROM mlatest GROUP BY country ORDER BY country",
    _WINNERS, _ORPHANS, _MERGED,
    "mlatest AS (SELECT * FROM merged WHERE date = (SELECT max(date) FROM merged))")

REVISED_COUNTRY_SERIES = with_facts(f"""
SELECT country, date, {strict()} AS total_cases
FROM merged WHERE country = 'Mirovia' AND outcome = 'confirmed'
GROUP BY country, date ORDER BY date""", _WINNERS, _ORPHANS, _MERGED)

REVISION_IMPACT = with_facts("""
SELECT coalesce(b.country, a.country) AS country, b.confirmed AS confirmed_before,
       a.confirmed AS confirmed_after, b.deaths AS deaths_before, a.deaths AS deaths_after
FROM before b FULL JOIN after a ON b.country = a.country
WHERE b.confirmed IS DISTINCT FROM a.confirmed OR b.deaths IS DISTINCT FROM a.deaths""",
    _WINNERS, _ORPHANS, _MERGED, LATEST,
    "mlatest AS (SELECT * FROM merged WHERE date = (SELECT max(date) FROM merged))",
    f"before AS (SELECT country, {_CROSS} FROM latest GROUP BY country)",
    f"after AS (SELECT country, {_CROSS} FROM mlatest GROUP BY country)")

STREAM_REVISIONS_UPSERT = (f"WITH {_WINNERS} SELECT outcome, country, province, report_date, cases, "
                           "released_at, revision_id FROM winners")

STREAM_LATEST_TOTALS = REVISED_LATEST_TOTALS


def _row_count(output: str, statement: str) -> str:
    return f"SELECT '{output}' AS output, count(*) AS rows FROM ({statement}) t"


# Row counts of the five stored dashboard outputs.
DASHBOARD_REFRESH = " UNION ALL ".join([
    _row_count("case_facts", LOAD_CASES),
    _row_count("country_series", COUNTRY_SERIES),
    _row_count("latest_totals", LATEST_TOTALS),
    _row_count("marker_layers", MARKER_LAYERS),
    _row_count("highlights", HIGHLIGHTS),
])

COUNTRY_DAILY_INCREASE = with_facts("""
SELECT country, outcome, date, total_cases,
       CASE WHEN lag(date) OVER w = date - 1 THEN total_cases - lag(total_cases) OVER w END AS new_cases
FROM daily WINDOW w AS (PARTITION BY country, outcome ORDER BY date)""",
    f"daily AS (SELECT country, outcome, date, {strict()} AS total_cases FROM facts "
    "GROUP BY country, outcome, date)")

FEED_DAY_GAPS = with_facts("""
SELECT outcome, country, province, lat, lon, first_day, last_day, filled_days
FROM (SELECT outcome, country, province, lat, lon,
             min(date) FILTER (WHERE cases IS NOT NULL) AS first_day,
             max(date) FILTER (WHERE cases IS NOT NULL) AS last_day,
             count(DISTINCT date) FILTER (WHERE cases IS NOT NULL) AS filled_days
      FROM facts GROUP BY outcome, country, province, lat, lon) p
WHERE first_day IS NULL OR first_day > (SELECT min(date) FROM facts)
   OR last_day < (SELECT max(date) FROM facts)""")

DOUBLING_TIMES = with_facts(f"""
SELECT a.country, a.outcome, a.date, a.total_cases,
       CASE WHEN a.total_cases > 0 THEN CAST(a.date - max(b.date) AS INTEGER) END AS doubling_days
FROM series a LEFT JOIN series b
  ON a.country = b.country AND a.outcome = b.outcome AND b.date < a.date AND 2 * b.total_cases <= a.total_cases
GROUP BY a.country, a.outcome, a.date, a.total_cases""", f"""series AS (
  SELECT country, outcome, date, {strict()} AS total_cases FROM facts GROUP BY ALL)""")

MARKER_TILES = with_facts("""
SELECT layer, CAST(zoom AS INTEGER) AS zoom,
       CAST(greatest(least(floor(2 ** zoom * (lon + 180) / 360), 2 ** zoom - 1), 0) AS INTEGER) AS tile_x,
       CAST(CASE WHEN lat > 85.0511 THEN 0 WHEN lat < -85.0511 THEN 2 ** zoom - 1
            ELSE greatest(least(floor(2 ** zoom * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2), 2 ** zoom - 1), 0)
            END AS INTEGER) AS tile_y,
       count(*) AS markers, CAST(sum(cases) AS BIGINT) AS cases, ln(sum(cases)) AS log_cases, avg(lat) AS lat, avg(lon) AS lon
FROM (SELECT country, province, lat, lon, outcome AS layer, sum(cases) AS cases
      FROM latest WHERE cases > 0 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
      GROUP BY country, province, lat, lon, outcome) m, range(11) z(zoom)
GROUP BY 1, 2, 3, 4""", LATEST)

_CLEAN = r"""trim(regexp_replace(nfc_normalize(coalesce({0}, '')),
  '[\t-\r \x{{85}}\x{{a0}}\x{{1680}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}]+', ' ', 'g'), ' ') AS {0}"""
_CLEAN_ROWS = "SELECT DISTINCT * REPLACE (" + _CLEAN.format("country_region") + ", " + _CLEAN.format("province_state") + ") FROM "

CURATED_CASES = f"""
WITH confirmed_once AS ({_CLEAN_ROWS} confirmed_wide), deaths_once AS ({_CLEAN_ROWS} deaths_wide),
{CASE_FACTS.replace("confirmed_wide", "confirmed_once").replace("deaths_wide", "deaths_once")}
SELECT date, country, province, lat, lon, {strict(where="outcome = 'confirmed'")} AS confirmed,
       {strict(where="outcome = 'deaths'")} AS deaths
FROM facts GROUP BY date, country, province, lat, lon"""

REVISION_HISTORY = f"""
WITH {_WINNERS}, versions AS (
  SELECT outcome, country, province, report_date, released_at, max(revision_id) AS revision_id,
         arg_max(struct_pack(cases := cases), revision_id).cases AS cases
  FROM revs GROUP BY outcome, country, province, report_date, released_at)
SELECT outcome, country, province, report_date, CAST(row_number() OVER cell AS INTEGER) AS version, cases, revision_id,
       released_at AS valid_from, lead(released_at) OVER cell AS valid_to
FROM versions WINDOW cell AS (PARTITION BY outcome, country, province, report_date ORDER BY released_at)"""

DATE_SEQUENCE = with_facts("""
SELECT country, outcome, date, total_cases, has_data IS NOT NULL AS has_data
FROM (SELECT DISTINCT country, outcome FROM facts)
CROSS JOIN (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM facts)
LEFT JOIN daily USING (country, outcome, date)""", f"""daily AS (
  SELECT country, outcome, date, {strict()} AS total_cases, true AS has_data FROM facts GROUP BY country, outcome, date)""")

# Great-circle distance in km between places a and b.
_DISTANCE = """2 * 6371 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
  + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))"""

HOTSPOTS = with_facts(f"""
SELECT country, province, lat, lon, new_cases, k AS neighbours, t AS nearby_cases,
       CASE WHEN s > 0 AND k < n THEN (t - m * k) / (s * sqrt((n * k - k * k) / (n - 1))) END AS score
FROM (SELECT a.country, a.province, a.lat, a.lon, a.new_cases, count(*) AS k, CAST(sum(b.new_cases) AS BIGINT) AS t
      FROM places a JOIN places b ON {_DISTANCE} <= 500 GROUP BY ALL),
     (SELECT count(*) AS n, avg(new_cases) AS m, stddev_pop(new_cases) AS s FROM places)""", f"""places AS (
  SELECT * FROM (
    SELECT country, province, lat, lon, {strict(where="date = last")} - {strict(where="date < last")} AS new_cases
    FROM facts, (SELECT max(date) AS last FROM facts)
    WHERE outcome = 'confirmed' AND date IN (last, last - 7) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0)
    GROUP BY country, province, lat, lon) WHERE new_cases IS NOT NULL)""")

CORRECTION_BURSTS = """
WITH weekly AS (
  SELECT CAST(date_trunc('week', released_at) AS DATE) AS week, outcome, country_region AS country,
         count(DISTINCT (coalesce(province_state, ''), report_date)) AS corrected_cells
  FROM case_revisions GROUP BY ALL),
compared AS (
  SELECT *, coalesce(sum(corrected_cells) OVER (PARTITION BY outcome, country ORDER BY week
         RANGE BETWEEN INTERVAL 84 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING), 0) / 12 AS usual_cells
  FROM weekly)
SELECT week, outcome, country, corrected_cells, usual_cells FROM compared
WHERE week >= (SELECT min(week) FROM weekly) + INTERVAL 84 DAYS
  AND corrected_cells >= 5 AND corrected_cells > 3 * usual_cells"""

CORRECTED_CELLS_TREND = """
WITH cells AS (
  SELECT DISTINCT outcome, CAST(released_at AS DATE) AS released_on, country_region, coalesce(province_state, '') AS province, report_date
  FROM case_revisions),
dates AS (
  SELECT outcome, CAST(unnest(generate_series(min(released_on), max(released_on), INTERVAL 1 DAY)) AS DATE) AS date
  FROM cells GROUP BY outcome)
SELECT date, outcome, count(DISTINCT (country_region, province, report_date)) AS corrected_cells
FROM dates JOIN cells USING (outcome) WHERE released_on BETWEEN date - 27 AND date GROUP BY ALL"""
