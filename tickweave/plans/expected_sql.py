"""DuckDB SQL that states what the published queries return.

These are independent restatements of the query semantics, run by the tests
over the same landing tables (registered as views under their table names) to
check the Spark plans. Each constant is named for what it computes. Shared
steps are common table expressions that later statements build on.
"""

from __future__ import annotations

# Price lines with their venue conventions, a parsed date and a parsed price.
# Date patterns are matched in full with a regex (MM and dd two digits, M and d
# one or two, yyyy four) and then read with strptime as a real calendar day.
PRICE_LINES_PARSED_CTE = r"""
located AS (
  SELECT p.file_id, p.line_no, p.asset, f.venue, f.landed_at,
         trim(p.date) AS dt, p.price AS pt,
         v.date_format, v.thousands_sep, v.decimal_mark, v.weekend_trading
  FROM price_lines p
  JOIN feed_files f ON f.file_id = p.file_id
  LEFT JOIN venues v ON v.venue = f.venue
),
dated AS (
  SELECT *,
    coalesce(
      CASE date_format
        WHEN 'MM/dd/yyyy' THEN CASE WHEN regexp_full_match(dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                               THEN CAST(try_strptime(dt, '%m/%d/%Y') AS DATE) END
        WHEN 'M/d/yyyy' THEN CASE WHEN regexp_full_match(dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                             THEN CAST(try_strptime(dt, '%m/%d/%Y') AS DATE) END
        WHEN 'dd.MM.yyyy' THEN CASE WHEN regexp_full_match(dt, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}')
                               THEN CAST(try_strptime(dt, '%d.%m.%Y') AS DATE) END
        WHEN 'dd/MM/yyyy' THEN CASE WHEN regexp_full_match(dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                               THEN CAST(try_strptime(dt, '%d/%m/%Y') AS DATE) END
        WHEN 'yyyy-MM-dd' THEN CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END
      END,
      CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END) AS date,
    CASE WHEN decimal_mark <> '.'
         THEN replace(CASE WHEN thousands_sep <> '' THEN replace(trim(pt), thousands_sep, '')
                           ELSE trim(pt) END, decimal_mark, '.')
         ELSE CASE WHEN thousands_sep <> '' THEN replace(trim(pt), thousands_sep, '')
                   ELSE trim(pt) END END AS num_text
  FROM located
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(num_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(num_text AS FLOAT))
         THEN CAST(TRY_CAST(num_text AS FLOAT) AS DOUBLE) END AS num
  FROM dated
),
typed AS (
  SELECT *, CASE WHEN num = -1 THEN NULL ELSE num END AS price
  FROM parsed
)"""

SILVER_PRICES_CTE = PRICE_LINES_PARSED_CTE + r""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asset, venue, date
                               ORDER BY landed_at DESC, file_id DESC, line_no DESC) AS rn
  FROM typed WHERE date IS NOT NULL
),
unfilled AS (
  SELECT asset, venue, date, price, weekend_trading FROM ranked WHERE rn = 1
),
silver AS (
  SELECT asset, venue, date,
         coalesce(price, avg(price) OVER (PARTITION BY asset, venue ORDER BY date
                                          ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)) AS price
  FROM unfilled
)"""

SILVER_INTEREST_CTE = r"""
ilocated AS (
  SELECT i.file_id, i.line_no, i.asset, f.landed_at, trim(i.week) AS wt, trim(i.value) AS vt
  FROM interest_lines i JOIN feed_files f ON f.file_id = i.file_id
),
ityped AS (
  SELECT *,
    CASE WHEN regexp_full_match(wt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(wt, '%Y-%m-%d') AS DATE) END AS week,
    CASE WHEN regexp_full_match(vt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(vt AS DOUBLE)) AS INTEGER) END AS interest
  FROM ilocated
),
iranked AS (
  SELECT *, row_number() OVER (PARTITION BY asset, week
                               ORDER BY landed_at DESC, file_id DESC, line_no DESC) AS rn
  FROM ityped WHERE week IS NOT NULL AND interest IS NOT NULL
),
silver_interest AS (
  SELECT asset, week, interest FROM iranked WHERE rn = 1
)"""

GOLD_CTE = "WITH " + SILVER_PRICES_CTE + "," + SILVER_INTEREST_CTE + r""",
smoothed AS (
  SELECT asset, venue, date, price,
         avg(price) OVER (PARTITION BY asset, venue ORDER BY date
                          ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS price_ma
  FROM silver
),
gold AS (
  SELECT s.asset, s.venue, s.date, s.price_ma, i.interest
  FROM smoothed s JOIN silver_interest i ON i.asset = s.asset AND i.week = s.date
)"""

SILVER_PRICES_SQL = "WITH " + SILVER_PRICES_CTE + "\nSELECT asset, venue, date, price FROM silver"

SILVER_INTEREST_SQL = "WITH " + SILVER_INTEREST_CTE + "\nSELECT asset, week, interest FROM silver_interest"

GOLD_PRICE_INTEREST_SQL = GOLD_CTE + "\nSELECT asset, venue, date, price_ma, interest FROM gold"

# ---------------------------------------------------------------------------
# Line classification with every line kept (unknown files included).

PRICE_LINES_CLASSIFIED_CTE = r"""
all_located AS (
  SELECT p.file_id, p.line_no, p.asset, p.date AS date_text, p.price AS price_text,
         f.file_id IS NOT NULL AS known, f.venue, f.landed_at,
         trim(p.date) AS dt, p.price AS pt,
         v.date_format, v.thousands_sep, v.decimal_mark, v.weekend_trading
  FROM price_lines p
  LEFT JOIN feed_files f ON f.file_id = p.file_id
  LEFT JOIN venues v ON v.venue = f.venue
),
all_dated AS (
  SELECT *,
    coalesce(
      CASE date_format
        WHEN 'MM/dd/yyyy' THEN CASE WHEN regexp_full_match(dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                               THEN CAST(try_strptime(dt, '%m/%d/%Y') AS DATE) END
        WHEN 'M/d/yyyy' THEN CASE WHEN regexp_full_match(dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                             THEN CAST(try_strptime(dt, '%m/%d/%Y') AS DATE) END
        WHEN 'dd.MM.yyyy' THEN CASE WHEN regexp_full_match(dt, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}')
                               THEN CAST(try_strptime(dt, '%d.%m.%Y') AS DATE) END
        WHEN 'dd/MM/yyyy' THEN CASE WHEN regexp_full_match(dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                               THEN CAST(try_strptime(dt, '%d/%m/%Y') AS DATE) END
        WHEN 'yyyy-MM-dd' THEN CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END
      END,
      CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END) AS date,
    CASE WHEN decimal_mark <> '.'
         THEN replace(CASE WHEN thousands_sep <> '' THEN replace(trim(pt), thousands_sep, '')
                           ELSE trim(pt) END, decimal_mark, '.')
         ELSE CASE WHEN thousands_sep <> '' THEN replace(trim(pt), thousands_sep, '')
                   ELSE trim(pt) END END AS num_text
  FROM all_located
),
all_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(num_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(num_text AS FLOAT))
         THEN CAST(TRY_CAST(num_text AS FLOAT) AS DOUBLE) END AS num
  FROM all_dated
),
classified AS (
  SELECT *, CASE WHEN num = -1 THEN NULL ELSE num END AS price,
    CASE WHEN NOT known THEN 'unknown_file'
         WHEN date IS NULL THEN 'bad_date'
         WHEN pt IS NOT NULL AND trim(pt) <> '-1' AND num IS NULL THEN 'bad_price'
    END AS reason
  FROM all_parsed
)"""

INTEREST_LINES_CLASSIFIED_CTE = r"""
i_all AS (
  SELECT i.file_id, i.line_no, i.asset, f.file_id IS NOT NULL AS known, f.landed_at,
         trim(i.week) AS wt, trim(i.value) AS vt
  FROM interest_lines i LEFT JOIN feed_files f ON f.file_id = i.file_id
),
i_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(wt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(wt, '%Y-%m-%d') AS DATE) END AS week,
    CASE WHEN regexp_full_match(vt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(vt AS DOUBLE)) AS INTEGER) END AS interest
  FROM i_all
),
i_classified AS (
  SELECT *, CASE WHEN NOT known THEN 'unknown_file'
                 WHEN week IS NULL THEN 'bad_week'
                 WHEN interest IS NULL THEN 'bad_value' END AS reason
  FROM i_typed
)"""

PRICE_QUARANTINE_SQL = "WITH " + PRICE_LINES_CLASSIFIED_CTE + r"""
SELECT DISTINCT file_id, line_no, asset, reason FROM classified WHERE reason IS NOT NULL"""

INTEREST_QUARANTINE_SQL = "WITH " + INTEREST_LINES_CLASSIFIED_CTE + r"""
SELECT DISTINCT file_id, line_no, asset, reason FROM i_classified WHERE reason IS NOT NULL"""

PRICE_VALIDATION_REPORT_SQL = "WITH " + PRICE_LINES_CLASSIFIED_CTE + r""",
ranked_all AS (
  SELECT *, row_number() OVER (PARTITION BY asset, venue, date
                               ORDER BY landed_at DESC, file_id DESC, line_no DESC) AS rn
  FROM classified WHERE known AND date IS NOT NULL
),
per_file AS (
  SELECT file_id, count(*) AS n_lines,
         count(*) FILTER (WHERE date IS NULL) AS n_bad_date,
         count(*) FILTER (WHERE reason = 'bad_price') AS n_bad_price,
         count(*) FILTER (WHERE date IS NOT NULL AND (pt IS NULL OR trim(pt) = '-1')) AS n_missing_price
  FROM classified WHERE known GROUP BY file_id
),
kept AS (
  SELECT file_id, count(*) FILTER (WHERE rn = 1) AS n_kept,
         count(*) FILTER (WHERE rn > 1) AS n_superseded
  FROM ranked_all GROUP BY file_id
)
SELECT f.file_id, f.asset, f.venue,
       coalesce(p.n_lines, 0) AS n_lines, coalesce(p.n_bad_date, 0) AS n_bad_date,
       coalesce(p.n_bad_price, 0) AS n_bad_price, coalesce(p.n_missing_price, 0) AS n_missing_price,
       coalesce(k.n_kept, 0) AS n_kept, coalesce(k.n_superseded, 0) AS n_superseded
FROM feed_files f LEFT JOIN per_file p USING (file_id) LEFT JOIN kept k USING (file_id)
WHERE f.feed = 'price'"""

INTEREST_VALIDATION_REPORT_SQL = "WITH " + INTEREST_LINES_CLASSIFIED_CTE + r""",
i_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asset, week
                               ORDER BY landed_at DESC, file_id DESC, line_no DESC) AS rn
  FROM i_classified WHERE reason IS NULL
),
per_file AS (
  SELECT file_id, count(*) AS n_lines,
         count(*) FILTER (WHERE reason = 'bad_week') AS n_bad_week,
         count(*) FILTER (WHERE reason = 'bad_value') AS n_bad_value
  FROM i_classified WHERE known GROUP BY file_id
),
kept AS (
  SELECT file_id, count(*) FILTER (WHERE rn = 1) AS n_kept,
         count(*) FILTER (WHERE rn > 1) AS n_superseded
  FROM i_ranked GROUP BY file_id
)
SELECT f.file_id, f.asset, coalesce(p.n_lines, 0) AS n_lines,
       coalesce(p.n_bad_week, 0) AS n_bad_week, coalesce(p.n_bad_value, 0) AS n_bad_value,
       coalesce(k.n_kept, 0) AS n_kept, coalesce(k.n_superseded, 0) AS n_superseded
FROM feed_files f LEFT JOIN per_file p USING (file_id) LEFT JOIN kept k USING (file_id)
WHERE f.feed = 'interest'"""

# Silver prices with the venue's weekend flag, shared by the calendar queries.
SILVER_WITH_VENUE_CTE = "WITH " + SILVER_PRICES_CTE + r""",
sv AS (
  SELECT s.asset, s.venue, s.date, s.price, u.price AS price_raw, v.weekend_trading
  FROM silver s
  JOIN unfilled u ON u.asset = s.asset AND u.venue IS NOT DISTINCT FROM s.venue AND u.date = s.date
  LEFT JOIN venues v ON v.venue = s.venue
),
spans AS (
  SELECT asset, venue, any_value(weekend_trading) AS weekend_trading,
         min(date) AS first_date, max(date) AS last_date
  FROM sv GROUP BY asset, venue
),
cal AS (
  SELECT sp.asset, sp.venue, CAST(d.d AS DATE) AS date, sp.weekend_trading
  FROM spans sp, LATERAL (SELECT unnest(generate_series(sp.first_date, sp.last_date,
                                                        INTERVAL 1 DAY)) AS d) d
),
expected AS (
  SELECT * FROM cal WHERE weekend_trading OR isodow(date) <= 5
)"""

SERIES_COVERAGE_SQL = SILVER_WITH_VENUE_CTE + r""",
exp_counts AS (
  SELECT e.asset, e.venue, count(*) AS n_expected,
         count(*) FILTER (WHERE s.date IS NULL) AS n_absent
  FROM expected e LEFT JOIN sv s
    ON s.asset = e.asset AND s.venue IS NOT DISTINCT FROM e.venue AND s.date = e.date
  GROUP BY e.asset, e.venue
)
SELECT sp.asset, sp.venue, sp.first_date, sp.last_date,
       (SELECT count(*) FROM sv WHERE sv.asset = sp.asset AND sv.venue IS NOT DISTINCT FROM sp.venue) AS n_rows,
       coalesce(ec.n_expected, 0) AS n_expected, coalesce(ec.n_absent, 0) AS n_absent,
       (SELECT count(*) FROM sv WHERE sv.asset = sp.asset AND sv.venue IS NOT DISTINCT FROM sp.venue
          AND sv.price_raw IS NULL) AS n_missing,
       (SELECT count(*) FROM sv WHERE sv.asset = sp.asset AND sv.venue IS NOT DISTINCT FROM sp.venue
          AND sv.price IS NULL) AS n_unfilled
FROM spans sp LEFT JOIN exp_counts ec ON ec.asset = sp.asset AND ec.venue IS NOT DISTINCT FROM sp.venue"""

PRICE_CALENDAR_GAPS_SQL = SILVER_WITH_VENUE_CTE + r""",
marked AS (
  SELECT e.asset, e.venue, e.date, s.date IS NULL AS missing,
         row_number() OVER (PARTITION BY e.asset, e.venue ORDER BY e.date) AS pos
  FROM expected e LEFT JOIN sv s
    ON s.asset = e.asset AND s.venue IS NOT DISTINCT FROM e.venue AND s.date = e.date
),
islands AS (
  SELECT *, pos - row_number() OVER (PARTITION BY asset, venue ORDER BY date) AS grp
  FROM marked WHERE missing
)
SELECT asset, venue, min(date) AS gap_start, max(date) AS gap_end, CAST(count(*) AS INTEGER) AS n_days
FROM islands GROUP BY asset, venue, grp"""

DENSIFY_DAILY_CALENDAR_SQL = SILVER_WITH_VENUE_CTE + r"""
SELECT coalesce(e.asset, s.asset) AS asset, coalesce(e.venue, s.venue) AS venue,
       coalesce(e.date, s.date) AS date, s.date IS NOT NULL AS present, s.price
FROM expected e FULL OUTER JOIN sv s
  ON s.asset = e.asset AND s.venue IS NOT DISTINCT FROM e.venue AND s.date = e.date"""

IMPUTE_CALENDAR_DAYS_SQL = SILVER_WITH_VENUE_CTE + r""",
dense AS (
  SELECT coalesce(e.asset, s.asset) AS asset, coalesce(e.venue, s.venue) AS venue,
         coalesce(e.date, s.date) AS date, s.date IS NOT NULL AS present, s.price_raw AS price
  FROM expected e FULL OUTER JOIN sv s
    ON s.asset = e.asset AND s.venue IS NOT DISTINCT FROM e.venue AND s.date = e.date
)
SELECT asset, venue, date, present,
       coalesce(price, avg(price) OVER (PARTITION BY asset, venue ORDER BY date
                                        ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)) AS price
FROM dense"""

PRICE_REVISIONS_SQL = "WITH " + PRICE_LINES_CLASSIFIED_CTE + r""",
valid AS (SELECT * FROM classified WHERE known AND date IS NOT NULL)
SELECT asset, venue, date, count(*) AS n_lines,
       count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS n_values,
       arg_min_null(price, (landed_at, file_id, line_no)) AS first_price,
       arg_max_null(price, (landed_at, file_id, line_no)) AS last_price
FROM valid GROUP BY asset, venue, date
HAVING count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) >= 2"""

LATE_ARRIVALS_SQL = "WITH " + PRICE_LINES_CLASSIFIED_CTE + r""",
valid AS (SELECT * FROM classified WHERE known AND date IS NOT NULL),
files AS (
  SELECT DISTINCT file_id, asset, venue, landed_at FROM valid
),
water AS (
  SELECT f.file_id, f.asset, f.venue,
         (SELECT max(v.date) FROM valid v
           WHERE v.asset = f.asset AND v.venue IS NOT DISTINCT FROM f.venue
             AND v.landed_at < f.landed_at) AS high_water
  FROM files f
)
SELECT v.file_id, v.asset, v.venue, any_value(v.landed_at) AS landed_at, count(*) AS n_valid,
       count(*) FILTER (WHERE v.date < w.high_water) AS n_late, any_value(w.high_water) AS high_water
FROM valid v JOIN water w ON w.file_id = v.file_id AND w.asset = v.asset
  AND w.venue IS NOT DISTINCT FROM v.venue
GROUP BY v.file_id, v.asset, v.venue"""

REPEATED_PRICE_LINES_SQL = r"""
SELECT p.asset, f.venue, p.date AS date_text, p.price AS price_text,
       count(*) AS n_copies, count(DISTINCT p.file_id) AS n_files
FROM price_lines p JOIN feed_files f ON f.file_id = p.file_id
GROUP BY p.asset, f.venue, p.date, p.price
HAVING count(*) >= 2"""

GOLD_UNMATCHED_WEEKS_SQL = SILVER_WITH_VENUE_CTE + "," + SILVER_INTEREST_CTE + r"""
SELECT sp.asset, sp.venue, i.week, i.interest,
       CASE WHEN sp.weekend_trading = false THEN 'closed_weekends' ELSE 'absent_day' END AS cause
FROM spans sp JOIN silver_interest i
  ON i.asset = sp.asset AND i.week BETWEEN sp.first_date AND sp.last_date
WHERE NOT EXISTS (SELECT 1 FROM sv WHERE sv.asset = sp.asset
                  AND sv.venue IS NOT DISTINCT FROM sp.venue AND sv.date = i.week)"""

PRICE_FORMAT_PROFILE_SQL = r"""
WITH lines AS (
  SELECT p.file_id, f.venue, trim(p.date) AS dt, p.date IS NOT NULL AS has_date
  FROM price_lines p JOIN feed_files f ON f.file_id = p.file_id WHERE f.feed = 'price'
),
patterns AS (
  SELECT DISTINCT date_format FROM venues
),
checked AS (
  SELECT l.file_id, l.venue, l.has_date, p.date_format,
    CASE p.date_format
      WHEN 'MM/dd/yyyy' THEN regexp_full_match(l.dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                             AND try_strptime(l.dt, '%m/%d/%Y') IS NOT NULL
      WHEN 'M/d/yyyy' THEN regexp_full_match(l.dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                           AND try_strptime(l.dt, '%m/%d/%Y') IS NOT NULL
      WHEN 'dd.MM.yyyy' THEN regexp_full_match(l.dt, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}')
                             AND try_strptime(l.dt, '%d.%m.%Y') IS NOT NULL
      WHEN 'dd/MM/yyyy' THEN regexp_full_match(l.dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                             AND try_strptime(l.dt, '%d/%m/%Y') IS NOT NULL
      WHEN 'yyyy-MM-dd' THEN regexp_full_match(l.dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             AND try_strptime(l.dt, '%Y-%m-%d') IS NOT NULL
    END AS ok
  FROM lines l CROSS JOIN patterns p
)
SELECT c.file_id, c.venue, c.date_format,
       coalesce(c.date_format = any_value(v.date_format), false) AS is_venue_format,
       count(*) FILTER (WHERE c.has_date) AS n_lines,
       count(*) FILTER (WHERE c.ok) AS n_parsed
FROM checked c LEFT JOIN venues v ON v.venue = c.venue
GROUP BY c.file_id, c.venue, c.date_format"""

ASSET_REFERENCE_CHECK_SQL = r"""
WITH codes AS (
  SELECT asset FROM assets UNION SELECT asset FROM feed_files
  UNION SELECT asset FROM price_lines UNION SELECT asset FROM interest_lines
),
all_lines AS (
  SELECT file_id, asset, 'price' AS kind FROM price_lines
  UNION ALL SELECT file_id, asset, 'interest' FROM interest_lines
)
SELECT c.asset,
       EXISTS (SELECT 1 FROM assets a WHERE a.asset = c.asset) AS in_assets,
       (SELECT count(*) FROM feed_files f WHERE f.asset = c.asset AND f.feed = 'price') AS n_price_files,
       (SELECT count(*) FROM feed_files f WHERE f.asset = c.asset AND f.feed = 'interest') AS n_interest_files,
       (SELECT count(*) FROM price_lines p WHERE p.asset = c.asset) AS n_price_lines,
       (SELECT count(*) FROM interest_lines i WHERE i.asset = c.asset) AS n_interest_lines,
       (SELECT count(*) FROM all_lines l JOIN feed_files f ON f.file_id = l.file_id
         WHERE l.asset = c.asset AND f.asset <> l.asset) AS n_mismatched_lines
FROM codes c"""

SMOOTHED_PRICES_SQL = "WITH " + SILVER_PRICES_CTE + r"""
SELECT asset, venue, date, price,
       avg(price) OVER (PARTITION BY asset, venue ORDER BY date
                        ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS price_ma
FROM silver"""

MOVING_AVG_DAYS_SQL = "WITH " + SILVER_PRICES_CTE + r"""
SELECT asset, venue, date, price,
       avg(price) OVER (PARTITION BY asset, venue ORDER BY date
                        RANGE BETWEEN INTERVAL 9 DAYS PRECEDING AND CURRENT ROW) AS price_ma_days
FROM silver"""

WEEKLY_RESAMPLE_SQL = "WITH " + SILVER_PRICES_CTE + r"""
SELECT asset, venue, CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week,
       avg(price) AS price_avg, count(price) AS n_obs
FROM silver GROUP BY ALL"""

MONTHLY_RESAMPLE_SQL = "WITH " + SILVER_PRICES_CTE + r"""
SELECT asset, venue, CAST(date_trunc('month', date) AS DATE) AS month,
       avg(price) AS price_avg, count(price) AS n_obs
FROM silver GROUP BY ALL"""

WEEKLY_OHLC_SQL = "WITH " + SILVER_PRICES_CTE + r"""
SELECT asset, venue, CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week,
       arg_min(price, date) FILTER (WHERE price IS NOT NULL) AS first_price,
       max(price) AS high, min(price) AS low,
       arg_max(price, date) FILTER (WHERE price IS NOT NULL) AS last_price,
       count(*) AS n_days
FROM silver GROUP BY ALL"""

JOIN_NEAREST_WEEK_SQL = "WITH " + SILVER_PRICES_CTE + "," + SILVER_INTEREST_CTE + r""",
cand AS (
  SELECT s.asset, s.venue, s.date, s.price, i.week, i.interest,
         row_number() OVER (PARTITION BY s.asset, s.venue, s.date
                            ORDER BY abs(s.date - i.week), i.week) AS rn
  FROM silver s JOIN silver_interest i
    ON i.asset = s.asset AND abs(s.date - i.week) <= 3
)
SELECT asset, venue, date, price, week, interest FROM cand WHERE rn = 1"""

GOLD_NEAREST_WEEK_SQL = "WITH " + SILVER_PRICES_CTE + "," + SILVER_INTEREST_CTE + r""",
ma AS (
  SELECT asset, venue, date,
         avg(price) OVER (PARTITION BY asset, venue ORDER BY date
                          RANGE BETWEEN INTERVAL 9 DAYS PRECEDING AND CURRENT ROW) AS price_ma
  FROM silver
),
cand AS (
  SELECT m.asset, m.venue, m.date, m.price_ma, i.week, i.interest,
         row_number() OVER (PARTITION BY m.asset, m.venue, m.date
                            ORDER BY abs(m.date - i.week), i.week) AS rn
  FROM ma m JOIN silver_interest i ON i.asset = m.asset AND abs(m.date - i.week) <= 3
)
SELECT asset, venue, date, price_ma, week, interest FROM cand WHERE rn = 1"""

GOLD_WEEKLY_RESAMPLED_SQL = "WITH " + SILVER_PRICES_CTE + "," + SILVER_INTEREST_CTE + r""",
wk AS (
  SELECT asset, venue, CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week,
         avg(price) AS price_avg, count(price) AS n_obs
  FROM silver GROUP BY ALL
)
SELECT w.asset, w.venue, w.week, w.price_avg, w.n_obs, i.interest
FROM wk w JOIN silver_interest i ON i.asset = w.asset AND i.week = w.week"""

PRICE_INTEREST_CORRELATION_SQL = GOLD_CTE + r"""
SELECT asset, venue, count(price_ma) AS n_pairs,
       CASE WHEN count(price_ma) >= 3 AND var_pop(price_ma) > 0
                 AND var_pop(interest) FILTER (WHERE price_ma IS NOT NULL) > 0
            THEN corr(price_ma, interest) END AS r
FROM gold GROUP BY asset, venue"""

LAGGED_INTEREST_CORRELATION_SQL = GOLD_CTE + r""",
series AS (SELECT DISTINCT asset, venue FROM gold),
lags AS (SELECT unnest(range(-4, 5)) AS lag_weeks),
pairs AS (
  SELECT g.asset, g.venue, l.lag_weeks, g.price_ma AS x, i.interest AS y
  FROM gold g CROSS JOIN lags l
  JOIN silver_interest i ON i.asset = g.asset AND i.week = g.date + CAST(7 * l.lag_weeks AS INTEGER)
  WHERE g.price_ma IS NOT NULL
)
SELECT s.asset, s.venue, CAST(l.lag_weeks AS INTEGER) AS lag_weeks, count(p.x) AS n_pairs,
       CASE WHEN count(p.x) >= 3 AND var_pop(p.x) > 0 AND var_pop(p.y) > 0
            THEN corr(p.x, p.y) END AS r
FROM series s CROSS JOIN lags l
LEFT JOIN pairs p ON p.asset = s.asset AND p.venue IS NOT DISTINCT FROM s.venue
  AND p.lag_weeks = l.lag_weeks
GROUP BY s.asset, s.venue, l.lag_weeks"""

INTEREST_PEAK_WEEKS_SQL = "WITH " + SILVER_INTEREST_CTE + r""",
top AS (SELECT asset, max(interest) AS m FROM silver_interest GROUP BY asset)
SELECT i.asset, i.week, i.interest,
       count(*) OVER (PARTITION BY i.asset) AS n_peaks
FROM silver_interest i JOIN top t ON t.asset = i.asset AND i.interest = t.m"""

INTEREST_YEARLY_PROFILE_SQL = "WITH " + SILVER_INTEREST_CTE + r"""
SELECT asset, CAST(year(week) AS INTEGER) AS year, count(*) AS n_weeks,
       avg(interest) AS mean_interest, min(interest) AS min_interest, max(interest) AS max_interest
FROM silver_interest GROUP BY ALL"""

GOLD_ROLLUP_ASSET_YEAR_SQL = GOLD_CTE + r"""
SELECT 'year' AS level, asset, venue, CAST(year(date) AS INTEGER) AS year, count(*) AS n_rows,
       avg(price_ma) AS avg_price_ma, avg(interest) AS avg_interest
FROM gold GROUP BY asset, venue, year(date)
UNION ALL
SELECT 'series', asset, venue, NULL, count(*), avg(price_ma), avg(interest)
FROM gold GROUP BY asset, venue
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), avg(price_ma), avg(interest) FROM gold"""

GOLD_WEEK_OVER_WEEK_SQL = GOLD_CTE + r""",
w AS (
  SELECT *, lag(date) OVER s AS prev_date, lag(price_ma) OVER s AS prev_ma,
         lag(interest) OVER s AS prev_interest
  FROM gold WINDOW s AS (PARTITION BY asset, venue ORDER BY date)
)
SELECT asset, venue, date, prev_date,
       CASE WHEN prev_ma IS NOT NULL AND price_ma IS NOT NULL AND prev_ma <> 0
            THEN price_ma / prev_ma - 1 END AS price_change,
       CAST(interest - prev_interest AS INTEGER) AS interest_change
FROM w"""

VENUE_CONSENSUS_PRICE_SQL = "WITH " + SILVER_PRICES_CTE + r"""
SELECT asset, date, count(price) AS n_venues, median(price) AS median_price,
       min(price) AS min_price, max(price) AS max_price,
       CASE WHEN median(price) <> 0 THEN (max(price) - min(price)) / median(price) END AS spread
FROM silver GROUP BY asset, date"""

PRICE_SPIKE_OUTLIERS_SQL = "WITH " + SILVER_PRICES_CTE + r""",
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY asset, venue ORDER BY date) AS pos FROM silver
),
nb AS (
  SELECT a.asset, a.venue, a.date, a.price, count(b.price) AS n_nb, median(b.price) AS m
  FROM numbered a JOIN numbered b
    ON b.asset = a.asset AND b.venue IS NOT DISTINCT FROM a.venue
   AND b.pos BETWEEN a.pos - 3 AND a.pos + 3 AND b.pos <> a.pos
  WHERE a.price IS NOT NULL
  GROUP BY a.asset, a.venue, a.date, a.price
)
SELECT asset, venue, date, price, m AS neighbour_median, price / m AS ratio
FROM nb WHERE n_nb >= 4 AND m > 0 AND abs(price - m) > 0.5 * m"""

PRICE_INTEREST_REGRESSION_SQL = GOLD_CTE + r""",
pts AS (SELECT * FROM gold WHERE price_ma IS NOT NULL),
fit AS (
  SELECT asset, venue, count(*) AS n, regr_intercept(interest, price_ma) AS a,
         regr_slope(interest, price_ma) AS b, var_pop(interest) AS vy, avg(interest) AS my,
         var_pop(price_ma) AS vx
  FROM pts GROUP BY asset, venue
)
SELECT f.asset, f.venue, f.n, f.a AS intercept, f.b AS slope,
       CASE WHEN f.vy > 0 THEN 1 - sum(power(p.interest - (f.a + f.b * p.price_ma), 2))
                                  / sum(power(p.interest - f.my, 2)) END AS r2
FROM fit f JOIN pts p ON p.asset = f.asset AND p.venue IS NOT DISTINCT FROM f.venue
WHERE f.n >= 3 AND f.vx > 0
GROUP BY f.asset, f.venue, f.n, f.a, f.b, f.vy"""

RAW_INGEST_SQL = r"""
WITH counts AS (
  SELECT file_id, 'price' AS feed, count(*) AS n FROM price_lines GROUP BY file_id
  UNION ALL
  SELECT file_id, 'interest', count(*) FROM interest_lines GROUP BY file_id
)
SELECT f.file_id, f.feed, f.asset,
       CASE WHEN coalesce(c.n, 0) > 0 THEN 'landed' ELSE 'missing_or_empty' END AS status,
       coalesce(c.n, 0) AS n_rows
FROM feed_files f LEFT JOIN counts c ON c.file_id = f.file_id AND c.feed = f.feed"""

WAREHOUSE_SPLIT_SQL = GOLD_CTE + r"""
SELECT 'price' AS target, asset, venue, date AS day, price_ma AS value FROM gold
UNION ALL
SELECT DISTINCT 'interest', asset, CAST(NULL AS VARCHAR), date, CAST(interest AS DOUBLE) FROM gold"""

RAW_TO_WAREHOUSE_SQL = GOLD_CTE + r"""
SELECT 'ingest' AS stage, 'done' AS status,
       (SELECT count(*) FROM price_lines) + (SELECT count(*) FROM interest_lines) AS n_rows
UNION ALL SELECT 'silver_prices', 'done', count(*) FROM silver
UNION ALL SELECT 'silver_interest', 'done', count(*) FROM silver_interest
UNION ALL SELECT stage, 'done', (SELECT count(*) FROM gold) FROM (VALUES ('gold'), ('load')) t(stage)"""

STREAMING_WEEKLY_CLOSE_SQL = "WITH " + PRICE_LINES_PARSED_CTE + r""",
on_time AS (
  SELECT * FROM typed
  WHERE date IS NOT NULL
    AND landed_at < timezone('UTC', CAST(CAST(date - CAST(dayofweek(date) AS INTEGER) + 21 AS DATE) AS TIMESTAMP))
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asset, venue, date
                               ORDER BY landed_at DESC, file_id DESC, line_no DESC) AS rn
  FROM on_time
),
filled AS (
  SELECT asset, venue, date,
         coalesce(price, avg(price) OVER (PARTITION BY asset, venue ORDER BY date
                                          ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)) AS price
  FROM ranked WHERE rn = 1
)
SELECT asset, venue, CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week,
       avg(price) AS price_avg, count(price) AS n_obs
FROM filled GROUP BY ALL"""

ASSET_INTEREST_SIMILARITY_SQL = "WITH " + SILVER_INTEREST_CTE + r""",
pairs AS (
  SELECT a.asset, b.asset AS other_asset, count(*) AS n_weeks,
         corr(a.interest, b.interest) AS r,
         var_pop(a.interest) AS va, var_pop(b.interest) AS vb
  FROM silver_interest a JOIN silver_interest b ON a.week = b.week AND a.asset <> b.asset
  GROUP BY a.asset, b.asset
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asset ORDER BY r DESC, other_asset) AS rank
  FROM pairs WHERE n_weeks >= 52 AND va > 0 AND vb > 0
)
SELECT asset, CAST(rank AS INTEGER) AS rank, other_asset, r, n_weeks FROM ranked WHERE rank <= 5"""

INTEREST_LINES_AS_TEXT_SQL = r"""
SELECT file_id, week, value FROM interest_lines"""

INTEREST_LINES_BY_ASSET_SQL = r"""
SELECT f.asset, i.file_id, i.week, i.value
FROM interest_lines i LEFT JOIN feed_files f ON f.file_id = i.file_id"""

PRICE_LINES_TYPED_SQL = "WITH " + PRICE_LINES_CLASSIFIED_CTE + r"""
SELECT file_id, line_no, asset, venue, date, num AS price FROM classified"""

PRICE_LINES_SENTINEL_NULL_SQL = "WITH " + PRICE_LINES_CLASSIFIED_CTE + r"""
SELECT file_id, line_no, asset, venue, date, price FROM classified"""

INTEREST_LINES_TYPED_SQL = "WITH " + INTEREST_LINES_CLASSIFIED_CTE + r"""
SELECT file_id, line_no, asset, week, interest FROM i_typed"""

INTEREST_LINES_COMPLETE_SQL = "WITH " + INTEREST_LINES_CLASSIFIED_CTE + r"""
SELECT file_id, line_no, asset, week, interest FROM i_typed
WHERE week IS NOT NULL AND interest IS NOT NULL"""

SMOOTHED_PRICES_ON_INTEREST_WEEKS_SQL = GOLD_CTE + r"""
SELECT s.asset, s.venue, s.date, s.price, s.price_ma, i.interest
FROM smoothed s JOIN silver_interest i ON i.asset = s.asset AND i.week = s.date"""

# ---------------------------------------------------------------------------
# Candles, withdrawn files, market index and strategy test.

_CANDLE_NUMBER = r"""
  CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST({text} AS FLOAT))
       THEN nullif(CAST(TRY_CAST({text} AS FLOAT) AS DOUBLE), -1) END"""

SILVER_CANDLES_SQL = "WITH " + PRICE_LINES_PARSED_CTE + r""",
kept AS (
  SELECT t.asset, t.venue, t.date, t.price AS close, t.thousands_sep AS sep, t.decimal_mark AS mark,
         p.open, p.high, p.low, trim(p.volume) AS vol
  FROM (SELECT DISTINCT * FROM typed WHERE date IS NOT NULL) t
  JOIN (SELECT DISTINCT * FROM price_lines) p ON p.file_id = t.file_id AND p.line_no = t.line_no
  QUALIFY row_number() OVER (PARTITION BY t.asset, t.venue, t.date
                             ORDER BY t.landed_at DESC, t.file_id DESC, t.line_no DESC) = 1
),
texts AS (
  SELECT *, CASE WHEN mark <> '.' THEN replace(o, mark, '.') ELSE o END AS ot,
         CASE WHEN mark <> '.' THEN replace(h, mark, '.') ELSE h END AS ht,
         CASE WHEN mark <> '.' THEN replace(l, mark, '.') ELSE l END AS lt
  FROM (SELECT *, CASE WHEN sep <> '' THEN replace(trim(open), sep, '') ELSE trim(open) END AS o,
               CASE WHEN sep <> '' THEN replace(trim(high), sep, '') ELSE trim(high) END AS h,
               CASE WHEN sep <> '' THEN replace(trim(low), sep, '') ELSE trim(low) END AS l FROM kept)
),
numbers AS (
  SELECT asset, venue, date, close, vol,""" + ",".join(
    f"{_CANDLE_NUMBER.format(text=text)} AS {name}" for text, name in (("ot", "open"), ("ht", "high"), ("lt", "low"))) + r"""
  FROM texts
)
SELECT asset, venue, date, open, high, low, close,
       CASE WHEN regexp_full_match(vol, '[0-9]+([.][0-9]+)?[KMBkmb]?')
            THEN CAST(regexp_replace(vol, '[KMBkmb]', '') AS DOUBLE)
                 * CASE upper(right(vol, 1)) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END
       END AS volume,
       CASE WHEN open + high + low + close IS NOT NULL
            THEN low <= least(open, close) AND high >= greatest(open, close) END AS consistent
FROM numbers"""

GOLD_WITHOUT_WITHDRAWN_FILES_SQL = GOLD_PRICE_INTEREST_SQL.replace("WITH ", r"""WITH feed_files AS (
  SELECT * FROM main.feed_files
  WHERE landed_at < TIMESTAMPTZ '2025-01-15 00:00:00+00' OR landed_at >= TIMESTAMPTZ '2025-02-15 00:00:00+00'
),
""", 1)

ASSET_CLASS_INDEX_SQL = "WITH weekly AS (" + WEEKLY_OHLC_SQL + r"""
),
ratios AS (
  SELECT a.asset_class, w.week, ln(w.last_price / b.last_price) AS move
  FROM weekly w JOIN weekly b ON b.asset = w.asset AND b.venue IS NOT DISTINCT FROM w.venue AND b.week = w.week - 7
  JOIN assets a ON a.asset = w.asset
  WHERE w.last_price > 0 AND b.last_price > 0
),
moves AS (SELECT asset_class, week, count(*) AS n_series, avg(move) AS move FROM ratios GROUP BY ALL)
SELECT asset_class, week, n_series,
       100 * exp(sum(move) OVER (PARTITION BY asset_class ORDER BY week)) AS index_value
FROM moves"""

INTEREST_STRATEGY_BACKTEST_SQL = "WITH weekly AS (" + WEEKLY_OHLC_SQL + r"""
),
known AS (""" + SILVER_INTEREST_SQL + r"""
),
traded AS (
  SELECT w.asset, w.venue, ln(n.last_price / w.last_price) AS move,
         i.interest > (a.interest + b.interest + c.interest) / 3.0 AS short
  FROM weekly w JOIN weekly n ON n.asset = w.asset AND n.venue IS NOT DISTINCT FROM w.venue AND n.week = w.week + 7
  JOIN known i ON i.asset = w.asset AND i.week = w.week
  JOIN known a ON a.asset = w.asset AND a.week = w.week - 7
  JOIN known b ON b.asset = w.asset AND b.week = w.week - 14
  JOIN known c ON c.asset = w.asset AND c.week = w.week - 21
  WHERE w.last_price > 0 AND n.last_price > 0
)
SELECT asset, venue, count(*) AS n_weeks, count(*) FILTER (WHERE short) AS n_short,
       exp(sum(CASE WHEN short THEN -move ELSE move END)) AS strategy_growth, exp(sum(move)) AS hold_growth
FROM traded GROUP BY ALL"""

INTEREST_SURGE_PRICES_SQL = "WITH weekly AS (" + WEEKLY_OHLC_SQL + r"""
),
known AS (""" + SILVER_INTEREST_SQL + r"""
),
judged AS (
  SELECT i.asset, i.week, i.interest > 0 AND i.interest >= 2 * sum(b.interest) / 4.0 AS surge
  FROM known i JOIN known b ON b.asset = i.asset AND b.week IN (i.week - 7, i.week - 14, i.week - 21, i.week - 28)
  GROUP BY i.asset, i.week, i.interest HAVING count(*) = 4
)
SELECT w.asset, w.venue, CAST((o.week - w.week) // 7 AS INTEGER) AS offset_weeks, count(*) FILTER (WHERE surge) AS n_surges,
       exp(avg(ln(o.last_price / w.last_price)) FILTER (WHERE surge)) AS surge_ratio,
       count(*) AS n_weeks, exp(avg(ln(o.last_price / w.last_price))) AS usual_ratio
FROM weekly w JOIN judged j ON j.asset = w.asset AND j.week = w.week
JOIN weekly o ON o.asset = w.asset AND o.venue IS NOT DISTINCT FROM w.venue AND o.week BETWEEN w.week - 28 AND w.week + 56
WHERE w.last_price > 0 AND o.last_price > 0
GROUP BY ALL HAVING n_surges > 0"""

GOLD_LINEAGE_SQL = "WITH " + SILVER_PRICES_CTE + "," + SILVER_INTEREST_CTE + r""",
kept AS (
  SELECT asset, venue, date, price, file_id, line_no, row_number() OVER (PARTITION BY asset, venue ORDER BY date) AS n
  FROM ranked WHERE rn = 1
),
sources AS (
  SELECT k.asset, k.venue, k.n, s.file_id, s.line_no, 1.0 / count(*) OVER (PARTITION BY k.asset, k.venue, k.n) AS part
  FROM kept k JOIN kept s ON s.asset = k.asset AND s.venue IS NOT DISTINCT FROM k.venue
   AND s.n BETWEEN k.n - 2 AND k.n + 2 AND s.price IS NOT NULL AND (k.price IS NULL OR s.n = k.n)
),
matched AS (
  SELECT k.asset, k.venue, k.date, k.n, i.file_id, i.line_no
  FROM kept k JOIN iranked i ON i.rn = 1 AND i.asset = k.asset AND i.week = k.date
),
parts AS (
  SELECT m.asset, m.venue, m.date, s.file_id, s.line_no, sum(s.part) AS part
  FROM matched m JOIN sources s ON s.asset = m.asset AND s.venue IS NOT DISTINCT FROM m.venue AND s.n BETWEEN m.n - 9 AND m.n
  GROUP BY ALL
)
SELECT asset, venue, date, 'price' AS feed, file_id, line_no,
       part / sum(part) OVER (PARTITION BY asset, venue, date) AS weight FROM parts
UNION ALL
SELECT asset, venue, date, 'interest', file_id, line_no, 1.0 FROM matched"""

PRICE_DELIVERY_CHECK_SQL = "WITH " + PRICE_LINES_PARSED_CTE + r""",
chosen AS (
  SELECT file_id, asset, venue, date, landed_at, CASE WHEN price > 0 THEN price END AS price
  FROM typed WHERE date IS NOT NULL AND venue IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_id, date ORDER BY line_no DESC) = 1
),
known AS (
  SELECT f.file_id, c.date, c.price
  FROM feed_files f JOIN chosen c ON c.asset = f.asset AND c.venue = f.venue
   AND (c.landed_at < f.landed_at OR (c.landed_at = f.landed_at AND c.file_id < f.file_id))
  QUALIFY row_number() OVER (PARTITION BY f.file_id, c.date ORDER BY c.landed_at DESC, c.file_id DESC) = 1
),
common AS (
  SELECT c.file_id, count(*) AS n_common, count(*) FILTER (WHERE c.price <> k.price) AS n_changed,
         median(c.price / k.price) AS ratio
  FROM chosen c JOIN known k ON k.file_id = c.file_id AND k.date = c.date
  WHERE c.price IS NOT NULL AND k.price IS NOT NULL GROUP BY ALL
),
apart AS (
  SELECT c.file_id, abs(c.date - k.date) AS gap_days, median(c.price / k.price) AS ratio
  FROM chosen c JOIN known k ON k.file_id = c.file_id
  WHERE c.price IS NOT NULL AND k.price IS NOT NULL AND c.file_id NOT IN (SELECT file_id FROM common)
  GROUP BY ALL
),
closest AS (SELECT file_id, min(gap_days) AS gap_days, arg_min(ratio, gap_days) AS ratio FROM apart GROUP BY file_id)
SELECT f.file_id, f.asset, f.venue,
       (SELECT count(price) FROM chosen c WHERE c.file_id = f.file_id) AS n_days,
       coalesce(m.n_common, 0) AS n_common, coalesce(m.n_changed, 0) AS n_changed,
       CAST(CASE WHEN m.n_common > 0 THEN 0 ELSE a.gap_days END AS INTEGER) AS gap_days, coalesce(m.ratio, a.ratio) AS ratio
FROM feed_files f LEFT JOIN common m ON m.file_id = f.file_id LEFT JOIN closest a ON a.file_id = f.file_id
WHERE f.feed = 'price'"""
