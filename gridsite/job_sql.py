"""Reference SQL (DuckDB dialect) for the jobs in :mod:`gridsite.jobs`.

Each constant states, over the landed tables registered as views under their
own names, what one job returns.  The test-suite runs them with DuckDB and
compares the results with the Spark jobs; they are a second, independent
statement of the semantics and are not used by the jobs themselves.
"""

from __future__ import annotations

HUB = "HB_CENTRAL"

# Cleaned report rows with their parse results (one row per spp_rows row).
_PARSED = r"""
parsed AS (
  SELECT r.*,
    CASE WHEN regexp_full_match(r.deliveryDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(r.deliveryDate, '%Y-%m-%d') AS DATE) END AS d,
    regexp_replace(r.settlementPointPrice, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g') AS ptxt
  FROM spp_rows r
),
parsed2 AS (
  SELECT *,
    CASE WHEN regexp_full_match(ptxt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(ptxt AS DOUBLE))
         THEN TRY_CAST(ptxt AS DOUBLE) END AS p
  FROM parsed
),
classified AS (
  SELECT *,
    CASE WHEN settlementPoint IS NULL THEN 'missing_location'
         WHEN d IS NULL OR deliveryHour IS NULL OR deliveryInterval IS NULL THEN 'missing_time'
         WHEN p IS NULL THEN 'bad_price' END AS reason
  FROM parsed2
)
"""

_PANEL = (
    "WITH "
    + _PARSED
    + r""",
panel AS (
  SELECT CAST(d AS TIMESTAMP) + to_minutes(CAST(deliveryHour AS BIGINT) * 60 + (CAST(deliveryInterval AS BIGINT) - 1) * 15) AS ts,
         settlementPoint AS location, p AS price, request_id, row_no, posted_at
  FROM classified WHERE reason IS NULL
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY ts, posted_at, request_id, row_no) AS rn
  FROM panel
),
gaps AS (
  SELECT o.location, o.ts,
         CAST(epoch(o.ts) - epoch(q.ts) AS BIGINT) AS gap_seconds
  FROM ordered o JOIN ordered q ON q.location = o.location AND q.rn = o.rn - 1
),
cadence AS (
  SELECT CAST(coalesce(round_even(median(gap_seconds / 60.0), 0), 15) AS INTEGER) AS median_gap_minutes
  FROM gaps
),
cadence2 AS (
  SELECT median_gap_minutes,
         CAST(greatest(1, round_even(180.0 / median_gap_minutes, 0)) AS INTEGER) AS window_rows
  FROM cadence
),
rolling AS (
  SELECT o.location, o.ts, o.price,
         CASE WHEN count(*) = max(c.window_rows) THEN avg(q.price) END AS rolling_mean
  FROM ordered o CROSS JOIN cadence2 c
  JOIN ordered q ON q.location = o.location AND q.rn BETWEEN o.rn - c.window_rows + 1 AND o.rn
  GROUP BY o.location, o.ts, o.price, o.rn
),
daily AS (
  SELECT location, CAST(ts AS DATE) AS date, max(rolling_mean) - min(rolling_mean) AS daily_spread
  FROM rolling WHERE rolling_mean IS NOT NULL GROUP BY ALL
),
spread_stats AS (
  SELECT location, quantile_cont(daily_spread, 0.9) AS spread_p90,
         quantile_cont(daily_spread, 0.95) AS spread_p95, avg(daily_spread) AS spread_mean
  FROM daily GROUP BY location
),
negative AS (
  SELECT location, count(*) FILTER (WHERE price < 0) / count(*) AS cheap_freq_lt0 FROM panel GROUP BY location
),
spikes AS (
  SELECT o.location,
         count(*) AS n,
         count(*) FILTER (WHERE o.price > 500) AS f500,
         count(*) FILTER (WHERE o.price > 500 AND NOT coalesce(q.price > 500, false)) AS s500,
         count(*) FILTER (WHERE o.price > 1000) AS f1000,
         count(*) FILTER (WHERE o.price > 1000 AND NOT coalesce(q.price > 1000, false)) AS s1000
  FROM ordered o LEFT JOIN ordered q ON q.location = o.location AND q.rn = o.rn - 1
  GROUP BY o.location
),
spike_stats AS (
  SELECT location, f500 / n AS spike_freq_gt500, coalesce(f500 / nullif(s500, 0), 0) AS spike_runlen_gt500,
         f1000 / n AS spike_freq_gt1000, coalesce(f1000 / nullif(s1000, 0), 0) AS spike_runlen_gt1000
  FROM spikes
),
hub AS (
  SELECT ts, price AS hub_price, posted_at AS hub_posted_at, request_id AS hub_request_id, row_no AS hub_row_no
  FROM panel WHERE location = '"""
    + HUB
    + r"""'
),
basis AS (
  SELECT p.ts, p.location, p.price, h.hub_price, p.price - h.hub_price AS basis,
         row_number() OVER (PARTITION BY p.location ORDER BY p.ts, p.posted_at, p.request_id, p.row_no,
                                                       h.hub_posted_at, h.hub_request_id, h.hub_row_no) AS brn
  FROM panel p JOIN hub h ON p.ts = h.ts
),
basis_tail AS (
  SELECT location, quantile_cont(abs(basis), 0.95) AS basis_abs_p95, quantile_cont(abs(basis), 0.99) AS basis_abs_p99
  FROM basis GROUP BY location
),
signed AS (
  SELECT location, sign(basis) AS s, row_number() OVER (PARTITION BY location ORDER BY brn) AS srn
  FROM basis WHERE abs(basis) >= 1e-6
),
flip_counts AS (
  SELECT a.location, count(*) AS n, count(*) FILTER (WHERE b.s IS NOT NULL AND b.s <> a.s) AS f
  FROM signed a LEFT JOIN signed b ON b.location = a.location AND b.srn = a.srn - 1 GROUP BY a.location
),
flips AS (
  SELECT l.location, coalesce(f / greatest(1, n - 1), 0) AS basis_sign_flip_rate
  FROM (SELECT DISTINCT location FROM basis) l LEFT JOIN flip_counts USING (location)
),
q90 AS (SELECT location, quantile_cont(abs(basis), 0.9) AS q FROM basis GROUP BY location),
flagged AS (
  SELECT b.location, b.brn, abs(b.basis) > q.q AS x FROM basis b JOIN q90 q USING (location)
),
episodes AS (
  SELECT a.location,
         coalesce(count(*) FILTER (WHERE a.x) / nullif(count(*) FILTER (WHERE a.x AND NOT coalesce(b.x, false)), 0), 0)
           AS basis_extreme_avg_runlen
  FROM flagged a LEFT JOIN flagged b ON b.location = a.location AND b.brn = a.brn - 1 GROUP BY a.location
),
features AS (
  SELECT s.location, spread_p90, spread_p95, spread_mean, cheap_freq_lt0,
         spike_freq_gt500, spike_runlen_gt500, spike_freq_gt1000, spike_runlen_gt1000,
         basis_abs_p95, basis_abs_p99, basis_sign_flip_rate, basis_extreme_avg_runlen
  FROM spread_stats s
  LEFT JOIN negative USING (location) LEFT JOIN spike_stats USING (location)
  LEFT JOIN basis_tail USING (location) LEFT JOIN flips USING (location) LEFT JOIN episodes USING (location)
),
cells AS (SELECT ts, location, avg(basis) AS basis FROM basis GROUP BY ts, location),
monthly AS (
  SELECT location, strftime(date, '%Y-%m') AS month, avg(daily_spread) AS monthly_spread FROM daily GROUP BY ALL
)
"""
)

NORMALIZE_PRICES_SQL = _PANEL + "SELECT ts, location, price, request_id, row_no, posted_at FROM panel"
PRICE_ROW_QUARANTINE_SQL = (
    "WITH " + _PARSED + "SELECT request_id, row_no, settlementPoint, deliveryDate, settlementPointPrice, reason "
    "FROM classified WHERE reason IS NOT NULL"
)
INTERVAL_GAPS_SQL = _PANEL + "SELECT location, ts, gap_seconds FROM gaps"
INFER_CADENCE_SQL = _PANEL + "SELECT median_gap_minutes, window_rows FROM cadence2"
ROLLING_MEAN_3H_SQL = _PANEL + "SELECT location, ts, price, rolling_mean FROM rolling"
DAILY_SPREAD_SQL = _PANEL + "SELECT location, date, daily_spread FROM daily"
SPREAD_STATS_SQL = _PANEL + "SELECT * FROM spread_stats"
NEGATIVE_PRICE_SHARE_SQL = _PANEL + "SELECT * FROM negative"
SPIKE_STATS_SQL = _PANEL + "SELECT * FROM spike_stats"
HUB_SERIES_SQL = _PANEL + (
    "SELECT ts, hub_price, hub_posted_at AS posted_at, hub_request_id AS request_id, hub_row_no AS row_no FROM hub"
)
BASIS_VS_HUB_SQL = _PANEL + "SELECT ts, location, price, hub_price, basis FROM basis"
BASIS_TAIL_SQL = _PANEL + "SELECT * FROM basis_tail"
BASIS_SIGN_FLIP_RATE_SQL = _PANEL + "SELECT * FROM flips"
BASIS_EXTREME_EPISODES_SQL = _PANEL + "SELECT * FROM episodes"
BASIS_PIVOT_CELLS_SQL = _PANEL + "SELECT ts, location, basis FROM cells"
BASIS_CORRELATION_SQL = _PANEL + """,
locs AS (SELECT DISTINCT location FROM cells),
pairs AS (SELECT a.location AS location_a, b.location AS location_b FROM locs a JOIN locs b ON a.location < b.location),
joint AS (
  SELECT a.location AS location_a, b.location AS location_b, count(*) AS n,
         covar_pop(a.basis, b.basis) AS c, var_pop(a.basis) AS va, var_pop(b.basis) AS vb
  FROM cells a JOIN cells b ON a.ts = b.ts AND a.location < b.location GROUP BY ALL
)
SELECT location_a, location_b, CAST(coalesce(n, 0) AS BIGINT) AS n,
       CASE WHEN n >= 2 AND va > 0 AND vb > 0 THEN greatest(-1.0, least(1.0, c / sqrt(va * vb))) END AS rho
FROM pairs LEFT JOIN joint USING (location_a, location_b)
"""
HUB_MATCH_COVERAGE_SQL = _PANEL + """
SELECT location, count(*) AS n_rows, count(*) FILTER (WHERE ts IN (SELECT ts FROM hub)) AS n_matched,
       count(*) FILTER (WHERE ts IN (SELECT ts FROM hub)) / count(*) AS share
FROM panel GROUP BY location
"""
LOCATION_FEATURES_SQL = _PANEL + "SELECT * FROM features"
MONTHLY_SPREAD_SQL = _PANEL + "SELECT location, month, monthly_spread FROM monthly"
LOCATION_LABEL_SQL = _PANEL + "SELECT location, avg(monthly_spread) AS y FROM monthly GROUP BY location"

_RISK = _PANEL + """,
labels AS (SELECT location, avg(monthly_spread) AS y FROM monthly GROUP BY location),
training AS (SELECT f.*, l.y FROM features f JOIN labels l USING (location)),
monthly_t AS (SELECT * FROM monthly WHERE location IN (SELECT location FROM training)),
hurdle AS (SELECT quantile_cont(monthly_spread, 0.25) AS hurdle FROM monthly_t),
shortfall AS (
  SELECT location, month, greatest(hurdle - monthly_spread, 0.0) AS shortfall FROM monthly_t CROSS JOIN hurdle
),
tail AS (SELECT location, quantile_cont(shortfall, 0.95) AS q FROM shortfall GROUP BY location),
downside AS (
  SELECT s.location, avg(s.shortfall) FILTER (WHERE s.shortfall >= t.q) AS downside
  FROM shortfall s JOIN tail t USING (location) GROUP BY s.location
)
"""
TRAINING_SET_SQL = _RISK + "SELECT * FROM training"
REVENUE_HURDLE_SQL = _RISK + "SELECT hurdle FROM hurdle"
MONTHLY_SHORTFALL_SQL = _RISK + "SELECT location, month, shortfall FROM shortfall"
CVAR_DOWNSIDE_SQL = _RISK + "SELECT location, downside FROM downside"

DISTINCT_LOCATIONS_SQL = """
SELECT settlementPoint AS location, count(*) AS n_rows FROM spp_rows WHERE settlementPoint IS NOT NULL GROUP BY 1
"""
LOCATION_TYPE_SUMMARY_SQL = """
SELECT settlementPointType AS location_type, count(*) AS n_rows, count(DISTINCT settlementPoint) AS n_locations
FROM spp_rows GROUP BY 1
"""
REQUEST_INGEST_SUMMARY_SQL = "WITH " + _PARSED + """
SELECT request_id, count(*) AS n_rows, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason = 'bad_price') AS n_bad_price,
       count(DISTINCT settlementPoint) AS n_locations, min(d) AS first_date, max(d) AS last_date,
       min(posted_at) AS first_posted
FROM classified GROUP BY request_id
"""
_KEPT = "WITH " + _PARSED + """,
kept AS (
  SELECT settlementPoint AS location, d AS delivery_date, deliveryHour AS delivery_hour,
         deliveryInterval AS delivery_interval, coalesce(DSTFlag, false) AS dst_flag, DSTFlag AS dst_raw,
         p AS price, posted_at, request_id, row_no
  FROM classified WHERE reason IS NULL
)
"""
DUPLICATE_OBSERVATIONS_SQL = _KEPT + """
SELECT location, delivery_date, delivery_hour, delivery_interval, dst_flag, count(*) AS n_rows,
       count(DISTINCT price) AS n_prices, min(price) AS min_price, max(price) AS max_price
FROM kept GROUP BY ALL HAVING count(*) > 1
"""
PRICE_CORRECTIONS_SQL = _KEPT + """
SELECT location, delivery_date, delivery_hour, delivery_interval, dst_flag,
       arg_min(price, (posted_at, request_id, row_no)) AS first_price,
       arg_max(price, (posted_at, request_id, row_no)) AS last_price,
       count(DISTINCT price) AS n_versions,
       arg_max(posted_at, (posted_at, request_id, row_no)) AS last_posted
FROM kept GROUP BY ALL HAVING count(DISTINCT price) > 1
"""
MISSING_INTERVALS_SQL = _KEPT + """,
present AS (
  SELECT location, delivery_date, count(DISTINCT (delivery_hour, delivery_interval, dst_raw)) AS present
  FROM kept WHERE delivery_hour BETWEEN 1 AND 24 AND delivery_interval BETWEEN 1 AND 4 GROUP BY ALL
),
span AS (SELECT location, min(delivery_date) AS lo, max(delivery_date) AS hi FROM kept GROUP BY location),
days AS (
  SELECT location, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS delivery_date FROM span
),
calendar AS (
  SELECT location, delivery_date,
    CASE WHEN month(delivery_date) = 3 AND dayofweek(delivery_date) = 0 AND day(delivery_date) BETWEEN 8 AND 14 THEN 92
         WHEN month(delivery_date) = 11 AND dayofweek(delivery_date) = 0 AND day(delivery_date) <= 7 THEN 100
         ELSE 96 END AS expected
  FROM days
)
SELECT location, delivery_date, expected, CAST(coalesce(present, 0) AS INTEGER) AS present,
       expected - CAST(coalesce(present, 0) AS INTEGER) AS missing
FROM calendar LEFT JOIN present USING (location, delivery_date)
WHERE coalesce(present, 0) < expected
"""
LATE_POSTINGS_SQL = "WITH " + _PARSED + """
SELECT d AS delivery_date, count(*) AS n_rows,
       count(*) FILTER (WHERE (epoch(posted_at) - epoch(CAST(d + 1 AS TIMESTAMP))) / 3600.0 > 48) AS n_late,
       max((epoch(posted_at) - epoch(CAST(d + 1 AS TIMESTAMP))) / 3600.0) AS max_delay_hours_seen
FROM classified WHERE d IS NOT NULL GROUP BY d
"""
NORMALIZE_ARCHIVE_PRICES_SQL = """
SELECT delivery_datetime AS ts, settlement_point_name AS location, spp AS price, source_file
FROM spp_archive
WHERE delivery_datetime IS NOT NULL AND settlement_point_name IS NOT NULL AND spp IS NOT NULL AND isfinite(spp)
"""
COMBINED_PRICE_HISTORY_SQL = _PANEL + """
SELECT ts, location, price, 'report' AS source FROM panel
UNION ALL
SELECT delivery_datetime, settlement_point_name, spp, 'archive' FROM spp_archive
WHERE delivery_datetime IS NOT NULL AND settlement_point_name IS NOT NULL AND spp IS NOT NULL AND isfinite(spp)
"""
READ_CANDIDATE_LIST_SQL = r"""
WITH one AS (SELECT DISTINCT list_name, line_no, line FROM candidate_lists),
stripped AS (
  SELECT list_name, line_no,
         regexp_replace(line, '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS location
  FROM one
)
SELECT list_name, CAST(row_number() OVER (PARTITION BY list_name ORDER BY line_no) AS INTEGER) AS position, location
FROM stripped WHERE location <> '' AND NOT starts_with(location, '#')
"""
ELIGIBLE_LOCATIONS_SQL = """
WITH per AS (
  SELECT settlementPoint AS location, bool_or(coalesce(settlementPointType = 'RN', false)) AS rn
  FROM spp_rows WHERE settlementPoint IS NOT NULL GROUP BY 1
)
SELECT location FROM per WHERE rn OR NOT (SELECT coalesce(bool_or(rn), false) FROM per)
"""
_PINNED = """
pinned(param_position, location) AS (VALUES (1, 'HB_CENTRAL'), (2, 'HB_COAST'), (3, 'HB_PLAINS'), (4, 'HB_VALLEY'),
  (5, 'LZ_METRO'), (6, 'LZ_GULF'), (7, 'LZ_HILLS'), (8, 'LZ_DESERT'))
"""
PINNED_PRESENT_SQL = "WITH " + _PINNED + """
SELECT CAST(row_number() OVER (ORDER BY param_position) AS INTEGER) AS position, location
FROM pinned WHERE location IN (SELECT settlementPoint FROM spp_rows WHERE settlementPoint IS NOT NULL)
"""
EXCLUDE_PINNED_POOL_SQL = "WITH " + _PINNED + """,
per AS (
  SELECT settlementPoint AS location, bool_or(coalesce(settlementPointType = 'RN', false)) AS rn
  FROM spp_rows WHERE settlementPoint IS NOT NULL GROUP BY 1
)
SELECT location FROM per
WHERE (rn OR NOT (SELECT coalesce(bool_or(rn), false) FROM per)) AND location NOT IN (SELECT location FROM pinned)
"""
_SCAN = r"""
WITH one AS (SELECT DISTINCT list_name, line_no, line FROM candidate_lists WHERE list_name = 'rn_candidates_000_a'),
names AS (
  SELECT DISTINCT regexp_replace(line, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g') AS location FROM one
),
listed AS (SELECT location FROM names WHERE location <> '' AND NOT starts_with(location, '#')),
scan AS (
  SELECT * FROM spp_rows
  WHERE regexp_full_match(deliveryDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND CAST(try_strptime(deliveryDate, '%Y-%m-%d') AS DATE) BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
)
"""
SCAN_PRICE_WINDOW_SQL = _SCAN + "SELECT * FROM scan WHERE settlementPoint IN (SELECT location FROM listed)"
ENSURE_HUB_ROWS_SQL = _SCAN + (
    "SELECT * FROM scan WHERE settlementPoint IN (SELECT location FROM listed UNION SELECT '" + HUB + "')"
)

REFERENCE_SQL = {
    "normalize_prices": NORMALIZE_PRICES_SQL,
    "price_row_quarantine": PRICE_ROW_QUARANTINE_SQL,
    "interval_gaps": INTERVAL_GAPS_SQL,
    "infer_cadence": INFER_CADENCE_SQL,
    "rolling_mean_3h": ROLLING_MEAN_3H_SQL,
    "daily_spread": DAILY_SPREAD_SQL,
    "spread_stats": SPREAD_STATS_SQL,
    "negative_price_share": NEGATIVE_PRICE_SHARE_SQL,
    "spike_stats": SPIKE_STATS_SQL,
    "hub_series": HUB_SERIES_SQL,
    "basis_vs_hub": BASIS_VS_HUB_SQL,
    "basis_tail": BASIS_TAIL_SQL,
    "basis_sign_flip_rate": BASIS_SIGN_FLIP_RATE_SQL,
    "basis_extreme_episodes": BASIS_EXTREME_EPISODES_SQL,
    "basis_pivot_cells": BASIS_PIVOT_CELLS_SQL,
    "basis_correlation": BASIS_CORRELATION_SQL,
    "hub_match_coverage": HUB_MATCH_COVERAGE_SQL,
    "location_features": LOCATION_FEATURES_SQL,
    "monthly_spread": MONTHLY_SPREAD_SQL,
    "location_label": LOCATION_LABEL_SQL,
    "training_set": TRAINING_SET_SQL,
    "revenue_hurdle": REVENUE_HURDLE_SQL,
    "monthly_shortfall": MONTHLY_SHORTFALL_SQL,
    "cvar_downside": CVAR_DOWNSIDE_SQL,
    "distinct_locations": DISTINCT_LOCATIONS_SQL,
    "location_type_summary": LOCATION_TYPE_SUMMARY_SQL,
    "request_ingest_summary": REQUEST_INGEST_SUMMARY_SQL,
    "duplicate_observations": DUPLICATE_OBSERVATIONS_SQL,
    "price_corrections": PRICE_CORRECTIONS_SQL,
    "missing_intervals": MISSING_INTERVALS_SQL,
    "late_postings": LATE_POSTINGS_SQL,
    "normalize_archive_prices": NORMALIZE_ARCHIVE_PRICES_SQL,
    "combined_price_history": COMBINED_PRICE_HISTORY_SQL,
    "read_candidate_list": READ_CANDIDATE_LIST_SQL,
    "eligible_locations": ELIGIBLE_LOCATIONS_SQL,
    "pinned_present": PINNED_PRESENT_SQL,
    "exclude_pinned_pool": EXCLUDE_PINNED_POOL_SQL,
    "scan_price_window": SCAN_PRICE_WINDOW_SQL,
    "ensure_hub_rows": ENSURE_HUB_ROWS_SQL,
}


def reference_queries() -> dict[str, str]:
    """Job name -> reference SQL."""
    return dict(REFERENCE_SQL)
