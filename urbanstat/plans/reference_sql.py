"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant runs over the tables ``citypop_both``, ``citypop_fm`` and
``extract_lines`` registered as views under those names. They are plain,
unoptimised statements of the rules, used to test the Spark plans.
"""

# Typed rows: fields by position, rows without a valid measure dropped, blanks
# around numbers allowed.
_TYPED = """
typed AS (
  SELECT country_or_area AS country, CAST(trim(year) AS INTEGER) AS year, city,
         CAST(trim(value) AS DOUBLE) AS population, sex
  FROM {table}
  WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[a-zA-Z]*'))"""

TYPED_BOTH = _TYPED.format(table="citypop_both")
TYPED_FM = _TYPED.format(table="citypop_fm")

VALID_MEASURE_ROWS_SQL = """
SELECT * FROM citypop_both
WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[a-zA-Z]*')"""

TYPED_OBSERVATIONS_SQL = f"WITH {TYPED_BOTH} SELECT * FROM typed"

COUNTRY_YEAR_TOTALS_SQL = f"""WITH {TYPED_BOTH}
SELECT country, year, sum(population) AS population FROM typed GROUP BY country, year"""

CITY_YEAR_TOTALS_SQL = f"""WITH {TYPED_BOTH}
SELECT country, city, year, sum(population) AS population, count(*) AS n_rows
FROM typed GROUP BY country, city, year"""

SEX_YEAR_TOTALS_SQL = f"""WITH {TYPED_FM}
SELECT country, sex, year, sum(population) AS population FROM typed GROUP BY country, sex, year"""

LATEST_CITY_RECORDS_SQL = f"""WITH {TYPED_BOTH}
SELECT country, city, year, population FROM typed
QUALIFY row_number() OVER (PARTITION BY country, city ORDER BY year DESC, population DESC) = 1"""

LATEST_PERIOD_ROWS_SQL = f"""WITH {TYPED_BOTH}
SELECT * FROM typed QUALIFY year = max(year) OVER (PARTITION BY country)"""

# City totals in the country's latest year, the base of several reports.
CITY_TOTALS_CTE = f"""WITH {TYPED_BOTH},
country_latest AS (SELECT * FROM typed QUALIFY year = max(year) OVER (PARTITION BY country)),
city_totals AS (SELECT country, city, sum(population) AS population
                FROM country_latest GROUP BY country, city)"""

THRESHOLD_CITIES_SQL = f"""{CITY_TOTALS_CTE}
SELECT * FROM city_totals WHERE population >= 1000000"""

MILLION_CITIES_COUNTRY_LATEST_SQL = f"""{CITY_TOTALS_CTE}
SELECT country, count(city) AS n_cities FROM city_totals WHERE population >= 1000000 GROUP BY country"""

TOP_K_CITIES_SQL = f"""{CITY_TOTALS_CTE}
SELECT country, city, population,
       CAST(row_number() OVER (PARTITION BY country ORDER BY population DESC, city) AS INTEGER) AS rank
FROM city_totals QUALIFY rank <= 5"""

TOP_CITIES_COUNTRY_LATEST_SQL = f"""{CITY_TOTALS_CTE}
SELECT country, city FROM city_totals
QUALIFY row_number() OVER (PARTITION BY country ORDER BY population DESC, city) <= 5"""

COUNTRY_POPULATION_SQL = f"""WITH {TYPED_BOTH}
SELECT country, sum(population) AS population
FROM (SELECT * FROM typed QUALIFY year = max(year) OVER (PARTITION BY country))
GROUP BY country"""

CITY_SHARE_OF_COUNTRY_SQL = f"""{CITY_TOTALS_CTE}
SELECT country, city, population / nullif(sum(population) OVER (PARTITION BY country), 0) AS share
FROM city_totals"""

LATEST_YEAR_PER_COUNTRY_SQL = f"""WITH {TYPED_BOTH}
SELECT country, max(year) AS latest_year, count(*) AS n_rows, count(DISTINCT city) AS n_cities
FROM (SELECT * FROM typed QUALIFY year = max(year) OVER (PARTITION BY country))
GROUP BY country"""

REPEATED_CITY_YEARS_SQL = f"""WITH {TYPED_BOTH}
SELECT country, city, year, count(*) AS n_rows, count(DISTINCT population) AS n_values,
       min(population) AS min_population, max(population) AS max_population
FROM typed GROUP BY country, city, year HAVING count(*) >= 2"""

# Each city's own latest record.
CITY_LATEST_CTE = f"""WITH {TYPED_BOTH},
city_latest AS (SELECT country, city, year, population FROM typed
  QUALIFY row_number() OVER (PARTITION BY country, city ORDER BY year DESC, population DESC) = 1)"""

MILLION_CITIES_CITY_LATEST_SQL = f"""{CITY_LATEST_CTE}
SELECT country, count(*) FILTER (WHERE population >= 1000000) AS n_cities
FROM city_latest GROUP BY country"""

MILLION_CITIES_NONZERO_SQL = f"""{CITY_LATEST_CTE}
SELECT country, count(city) AS n_cities FROM city_latest WHERE population >= 1000000 GROUP BY country"""

TOP_CITIES_CITY_LATEST_SQL = f"""{CITY_LATEST_CTE}
SELECT country, list(city ORDER BY population DESC, city) AS cities
FROM (SELECT * FROM city_latest
      QUALIFY row_number() OVER (PARTITION BY country ORDER BY population DESC, city) <= 5)
GROUP BY country"""

STALE_CITIES_SQL = f"""WITH {TYPED_BOTH},
city_years AS (SELECT country, city, max(year) AS city_year FROM typed GROUP BY country, city)
SELECT country, city, city_year, country_year
FROM (SELECT *, max(city_year) OVER (PARTITION BY country) AS country_year FROM city_years)
WHERE city_year < country_year"""

# Sex label totals of the female/male extract.
SEX_TOTALS_CTE = f"""WITH {TYPED_FM},
sex_totals AS (SELECT country, sex, year, sum(population) AS p FROM typed GROUP BY country, sex, year)"""

SEX_SHARE_SQL = f"""{SEX_TOTALS_CTE}
SELECT country, sex, p / nullif(sum(p) OVER (PARTITION BY country), 0) AS ratio
FROM (SELECT * FROM sex_totals QUALIFY year = max(year) OVER (PARTITION BY country))"""

SEX_PERCENT_PAIR_SQL = f"""{SEX_TOTALS_CTE},
own_latest AS (SELECT country, sex, p FROM sex_totals
               QUALIFY year = max(year) OVER (PARTITION BY country, sex)),
slots AS (SELECT country, sex AS sex1, p AS p1,
                 coalesce(lead(sex) OVER w, 'sex2') AS sex2, coalesce(lead(p) OVER w, 0) AS p2,
                 row_number() OVER w AS slot
          FROM own_latest WINDOW w AS (PARTITION BY country ORDER BY sex))
SELECT country, sex1, p1 / nullif(p1 + p2, 0) * 100 AS pct1, sex2, p2 / nullif(p1 + p2, 0) * 100 AS pct2
FROM slots WHERE slot = 1"""

COUNTRY_PROFILE_SQL = f"""{CITY_LATEST_CTE},
typed_fm AS (
  SELECT country_or_area AS country, CAST(trim(year) AS INTEGER) AS year,
         CAST(trim(value) AS DOUBLE) AS population, sex
  FROM citypop_fm WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[a-zA-Z]*')),
fm_latest AS (SELECT country, sex, sum(population) AS p FROM
              (SELECT * FROM typed_fm QUALIFY year = max(year) OVER (PARTITION BY country))
              GROUP BY country, sex),
female AS (SELECT country, p / nullif(sum(p) OVER (PARTITION BY country), 0) AS female_ratio, sex
           FROM fm_latest),
pop AS (SELECT country, sum(population) AS population
        FROM (SELECT * FROM typed QUALIFY year = max(year) OVER (PARTITION BY country))
        GROUP BY country),
million AS (SELECT country, count(*) FILTER (WHERE population >= 1000000) AS n
            FROM city_latest GROUP BY country),
top AS (SELECT country, list(city ORDER BY population DESC, city) AS cities
        FROM (SELECT * FROM city_latest
              QUALIFY row_number() OVER (PARTITION BY country ORDER BY population DESC, city) <= 5)
        GROUP BY country)
SELECT pop.country, pop.population, coalesce(million.n, 0) AS n_million_cities,
       top.cities AS top_cities, female.female_ratio
FROM pop
LEFT JOIN million ON pop.country IS NOT DISTINCT FROM million.country
LEFT JOIN top ON pop.country IS NOT DISTINCT FROM top.country
LEFT JOIN female ON pop.country IS NOT DISTINCT FROM female.country AND female.sex = 'Female'"""

MILLION_CITIES_TEXT_LINES_SQL = f"""{CITY_LATEST_CTE}
SELECT '(' || coalesce(country, 'null') || ','
       || CAST(count(*) FILTER (WHERE population >= 1000000) AS VARCHAR) || ')' AS value
FROM city_latest GROUP BY country"""

CITY_GROWTH_SQL = f"""WITH {TYPED_BOTH},
city_years AS (SELECT country, city, year, max(population) AS p FROM typed GROUP BY country, city, year),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country, city ORDER BY year DESC) AS rn FROM city_years)
SELECT a.country, a.city, a.year, a.p AS population, b.year AS prev_year, b.p AS prev_population,
       a.p - b.p AS change, a.p / nullif(b.p, 0) AS ratio
FROM ranked a JOIN ranked b
  ON a.country IS NOT DISTINCT FROM b.country AND a.city = b.city AND a.rn = 1 AND b.rn = 2"""

COUNTRY_COVERAGE_SQL = f"""WITH {TYPED_BOTH},
city_years AS (SELECT DISTINCT country, city, year FROM typed),
marked AS (SELECT *, max(year) OVER (PARTITION BY country) AS latest,
                  max(year) OVER (PARTITION BY country, city) AS last_year FROM city_years),
years AS (SELECT country, year, latest, count(*) AS n, count(*) FILTER (WHERE last_year < latest) AS n_dropped
          FROM marked GROUP BY ALL)
SELECT country, year, n AS n_cities, n / max(n) FILTER (WHERE year = latest) OVER (PARTITION BY country) AS share, n_dropped
FROM years"""

COMPARABLE_COUNTRY_SERIES_SQL = f"""WITH {TYPED_BOTH},
years AS (SELECT DISTINCT country, year FROM typed),
figures AS (
  SELECT y.country, y.year, t.city, t.year AS own_year, t.population
  FROM years y JOIN typed t ON t.country IS NOT DISTINCT FROM y.country AND t.year <= y.year
  QUALIFY row_number() OVER (PARTITION BY y.country, y.year, t.city ORDER BY t.year DESC, t.population DESC) = 1)
SELECT country, year, sum(population), count(*), count(*) FILTER (WHERE own_year < year) FROM figures GROUP BY country, year"""

SEX_TOTAL_RECONCILIATION_SQL = f"""WITH {TYPED_BOTH},
{TYPED_FM.replace("typed AS", "typed_fm AS")},
sexes AS (SELECT country, city, year, max(population) FILTER (WHERE sex = 'Female') AS female,
                 max(population) FILTER (WHERE sex = 'Male') AS male
          FROM typed_fm WHERE sex IN ('Female', 'Male') GROUP BY ALL),
closest AS (
  SELECT s.*, CASE WHEN female + male IS NOT NULL THEN t.population END AS total
  FROM sexes s LEFT JOIN typed t ON t.country IS NOT DISTINCT FROM s.country AND t.city = s.city AND t.year = s.year
  QUALIFY row_number() OVER (PARTITION BY s.country, s.city, s.year
                             ORDER BY abs(female + male - t.population), t.population DESC) = 1)
SELECT *, female + male - total AS gap FROM closest"""

# Spellings of both extracts and what matching ones have in common.
_SPELLINGS = r"""WITH rows_of_both AS (
  SELECT 'both_sexes' AS extract, * FROM citypop_both UNION ALL SELECT 'female_male', * FROM citypop_fm),
spellings AS (SELECT country_or_area AS country, city, count(*) AS n_rows,
                     nfc_normalize(lower(nfc_normalize(regexp_replace(trim(city, ' '), ' +', ' ', 'g')))) AS plain
              FROM rows_of_both WHERE city IS NOT NULL GROUP BY ALL),
grouped AS (SELECT country, city, n_rows, count(*) OVER (PARTITION BY country, plain) AS n,
                   first_value(city) OVER (PARTITION BY country, plain ORDER BY n_rows DESC, city) AS main_city
            FROM spellings)"""

CITY_NAME_VARIANTS_SQL = f"""{_SPELLINGS}
SELECT country, city, main_city, n_rows FROM grouped WHERE n > 1"""

CITY_NAME_REPAIR_SQL = f"""{_SPELLINGS}
SELECT r.* REPLACE (coalesce(g.main_city, r.city) AS city)
FROM rows_of_both r LEFT JOIN grouped g ON g.country IS NOT DISTINCT FROM r.country_or_area AND g.city = r.city"""

# Typed rows of both extracts with the fields that revisions and corrections read.
_ALL_TYPED = r"""WITH all_rows AS (
  SELECT 'both_sexes' AS extract, * FROM citypop_both UNION ALL SELECT 'female_male', * FROM citypop_fm),
typed AS (
  SELECT extract, country_or_area AS country, CAST(trim(year) AS INTEGER) AS year, city, sex,
         CAST(trim(value) AS DOUBLE) AS population, city_type, value_footnotes,
         CASE WHEN regexp_full_match(source_year, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(source_year) AS INTEGER) END AS source_year
  FROM all_rows WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[a-zA-Z]*'))"""

SINGLE_COUNTS_SQL = f"""{_ALL_TYPED}
SELECT extract, country, city, year, sex, population, source_year,
       count(*) OVER (PARTITION BY extract, country, city, year, sex) AS n_counts
FROM typed
QUALIFY row_number() OVER (PARTITION BY extract, country, city, year, sex
                           ORDER BY coalesce(city_type = 'City proper', false) DESC, source_year DESC NULLS LAST, population DESC) = 1"""

REPORT_FOOTNOTES_SQL = f"""{_ALL_TYPED},
notes AS (SELECT DISTINCT extract, country_or_area AS footnote_no, year AS footnote FROM all_rows
          WHERE regexp_full_match(country_or_area, '[0-9]+') AND year IS NOT NULL
            AND coalesce(area, sex, city, city_type, record_type, reliability, source_year, value, value_footnotes) IS NULL),
latest AS (SELECT * FROM typed QUALIFY year = max(year) OVER (PARTITION BY extract, country)),
named AS (SELECT extract, country,
                 unnest(list_distinct(list_filter(list_transform(string_split(value_footnotes, ','), lambda n: trim(n)), lambda n: n <> ''))) AS footnote_no
          FROM latest)
SELECT n.extract, n.country, n.footnote_no, f.footnote, count(*) AS n_rows
FROM named n LEFT JOIN notes f ON f.extract = n.extract AND f.footnote_no = n.footnote_no GROUP BY ALL"""

REPORTS_AS_KNOWN_SQL = f"""{_ALL_TYPED},
published AS (SELECT *, coalesce(source_year, year) AS published FROM typed),
known AS (SELECT k.known_in, p.* FROM (SELECT DISTINCT published AS known_in FROM published) k JOIN published p ON p.published <= k.known_in),
latest AS (SELECT * FROM known QUALIFY year = max(year) OVER (PARTITION BY known_in, extract, country)),
cities AS (SELECT known_in, country, city, sum(population) AS p FROM latest WHERE extract = 'both_sexes' GROUP BY ALL),
sexes AS (SELECT known_in, country, sex, sum(population) AS p FROM latest WHERE extract = 'female_male' GROUP BY ALL)
SELECT known_in, 'population' AS report, country, CAST(NULL AS VARCHAR) AS label, sum(p) AS value FROM cities GROUP BY known_in, country
UNION ALL
SELECT known_in, 'citiesMillion', country, NULL, count(*) FROM cities WHERE p >= 1000000 GROUP BY known_in, country
UNION ALL
SELECT known_in, 'top5cities', country, city, row_number() OVER (PARTITION BY known_in, country ORDER BY p DESC, city) AS rn
FROM cities QUALIFY rn <= 5
UNION ALL
SELECT known_in, 'ratioPopulation', country, sex, p / nullif(sum(p) OVER (PARTITION BY known_in, country), 0) FROM sexes"""

CITY_SIZE_DISTRIBUTION_SQL = f"""WITH {TYPED_BOTH},
latest AS (SELECT country, city, population FROM typed
           QUALIFY row_number() OVER (PARTITION BY country, city ORDER BY year DESC, population DESC) = 1),
ranked AS (SELECT country, population, ln(population) AS x,
                  ln(row_number() OVER (PARTITION BY country ORDER BY population DESC)) AS y
           FROM latest WHERE population > 0)
SELECT country, count(*) AS n_cities,
       CASE WHEN min(population) < max(population) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(population) < max(population) THEN regr_r2(y, x) END AS r2
FROM ranked GROUP BY country"""
