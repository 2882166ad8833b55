"""Reference SQL (DuckDB dialect) for the profile jobs, used by the tests as an independent
statement of what each job returns. Each constant is a complete query over the raw tables
``profile_docs`` and ``term_fixes``; they share the chain of common table expressions below.
"""

_CHAIN = r"""
WITH docs AS (
  SELECT DISTINCT file_path, CAST(loaded_at AS TIMESTAMP) AS loaded_at, body FROM profile_docs
), classified AS (
  SELECT *, CASE
      WHEN body IS NULL THEN 'null'
      WHEN regexp_full_match(body, '\s*') THEN 'empty'
      WHEN NOT coalesce(json_valid(body), false) THEN 'malformed'
      WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
      WHEN coalesce(json_type(body, '$.memberId'), '') <> 'VARCHAR' THEN 'malformed'
      WHEN json_extract_string(body, '$.memberId') = '' THEN 'malformed'
    END AS reason
  FROM docs
), valid AS (
  SELECT file_path, loaded_at, body,
         json_extract_string(body, '$.memberId') AS member_id,
         json_extract_string(body, '$.givenName') AS given_name,
         json_extract_string(body, '$.familyName') AS family_name,
         try_strptime(json_extract_string(body, '$.updatedAt'), '%Y-%m-%dT%H:%M:%S') AS updated_at,
         CASE WHEN json_type(body, '$.positions') = 'ARRAY'
              THEN CAST(json_array_length(body, '$.positions') AS INTEGER) ELSE 0 END AS n_positions
  FROM classified WHERE reason IS NULL
), current_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id
                                 ORDER BY updated_at DESC NULLS LAST, loaded_at DESC, file_path DESC) AS rn
    FROM valid) WHERE rn = 1
), elements AS (
  SELECT member_id, CAST(i + 1 AS INTEGER) AS position_no,
         json_extract(body, '$.positions[' || i || ']') AS p
  FROM (SELECT member_id, body, unnest(range(n_positions)) AS i FROM current_rows)
), positions AS (
  SELECT member_id AS entity_id, position_no,
         CASE WHEN json_type(p, '$.affiliation.term.termNumber') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(p, '$.affiliation.term.termNumber') AS INTEGER) END AS term_no,
         json_extract_string(p, '$.affiliation.represents.regionCode') AS group_key,
         CASE WHEN regexp_full_match(json_extract_string(p, '$.startDate'), '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(json_extract_string(p, '$.startDate') AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(json_extract_string(p, '$.endDate'), '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(json_extract_string(p, '$.endDate') AS DATE) END AS end_date,
         json_extract_string(p, '$.departureReason') AS departure_reason,
         CASE WHEN regexp_full_match(json_extract_string(p, '$.affiliation.term.startDate'), '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(json_extract_string(p, '$.affiliation.term.startDate') AS DATE) END AS term_start,
         CASE WHEN regexp_full_match(json_extract_string(p, '$.affiliation.term.endDate'), '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(json_extract_string(p, '$.affiliation.term.endDate') AS DATE) END AS term_end
  FROM elements
  WHERE json_extract_string(p, '$.role.title') = 'Councillor'
), calendar AS (
  SELECT DISTINCT p.term_no, coalesce(f.term_start, p.term_start) AS term_start,
         coalesce(f.term_end, p.term_end) AS term_end
  FROM positions p LEFT JOIN term_fixes f ON p.term_no = f.term_no
), bounds AS (
  SELECT term_no, min(term_start) AS term_start, max(term_end) AS term_end FROM calendar GROUP BY term_no
), ordered AS (
  SELECT *, row_number() OVER w AS seq,
         lag(term_no) OVER w AS prev_term, lag(group_key) OVER w AS prev_group,
         lag(end_date) OVER w AS prev_end
  FROM positions
  WINDOW w AS (PARTITION BY entity_id ORDER BY term_no NULLS LAST,
               coalesce(start_date, end_date) NULLS LAST, position_no)
), marked AS (
  SELECT *, sum(CASE WHEN seq = 1 OR prev_term IS NULL OR term_no IS NULL OR term_no <> prev_term + 1
                          OR group_key IS NULL OR prev_group IS NULL OR group_key <> prev_group
                          OR prev_end IS NOT NULL THEN 1 ELSE 0 END)
              OVER (PARTITION BY entity_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS period_no
  FROM ordered
), periods AS (
  SELECT m.entity_id, CAST(m.period_no AS BIGINT) AS period_no,
         first(group_key ORDER BY seq) AS group_key,
         first(start_date ORDER BY seq) AS start_date,
         last(end_date ORDER BY seq) AS end_date,
         first(term_no ORDER BY seq) AS first_term,
         last(term_no ORDER BY seq) AS last_term
  FROM marked m GROUP BY m.entity_id, m.period_no
), service_periods AS (
  SELECT p.entity_id, p.period_no, p.group_key, p.start_date, p.end_date,
         s.term_start, e.term_end, p.first_term, p.last_term
  FROM periods p LEFT JOIN bounds s ON s.term_no = p.first_term
                 LEFT JOIN bounds e ON e.term_no = p.last_term
), cohort_first AS (
  SELECT first_term AS term_no, min(start_date) AS first_start FROM service_periods
  WHERE first_term IS NOT NULL GROUP BY first_term
), cohort_last AS (
  SELECT last_term AS term_no, min(end_date) AS last_end FROM service_periods
  WHERE last_term IS NOT NULL GROUP BY last_term
), imputed AS (
  SELECT p.entity_id, p.period_no, p.group_key,
         coalesce(p.start_date, CASE WHEN p.term_start IS NOT NULL THEN
             CASE WHEN cf.first_start IS NULL OR p.term_start <= cf.first_start THEN p.term_start
                  ELSE cf.first_start END END) AS start_date,
         coalesce(p.end_date, CASE WHEN p.term_end IS NOT NULL THEN
             CASE WHEN cl.last_end IS NULL OR p.term_end >= cl.last_end THEN p.term_end
                  ELSE cl.last_end END END) AS end_date,
         p.term_start, p.term_end, p.first_term, p.last_term,
         p.start_date IS NULL AS start_imputed, p.end_date IS NULL AS end_imputed,
         c.family_name
  FROM service_periods p
  LEFT JOIN cohort_first cf ON cf.term_no = p.first_term
  LEFT JOIN cohort_last cl ON cl.term_no = p.last_term
  LEFT JOIN current_rows c ON c.member_id = p.entity_id
), events AS (
  SELECT group_key, start_date AS date, 1 AS delta, entity_id, period_no FROM imputed
  WHERE group_key IS NOT NULL AND start_date IS NOT NULL
  UNION ALL
  SELECT group_key, end_date AS date, -1 AS delta, entity_id, period_no FROM imputed
  WHERE group_key IS NOT NULL AND end_date IS NOT NULL
), sweep AS (
  SELECT group_key, CAST(row_number() OVER w AS BIGINT) AS event_no, date, delta, entity_id, period_no,
         CAST(sum(delta) OVER (w ROWS UNBOUNDED PRECEDING) AS BIGINT) AS concurrent
  FROM events WINDOW w AS (PARTITION BY group_key ORDER BY date, delta, entity_id, period_no)
), points AS (
  SELECT group_key, event_no, date, concurrent FROM sweep WHERE concurrent > 2
)
"""

PROFILE_INGEST_SQL = _CHAIN + """
SELECT file_path, loaded_at, member_id, given_name, family_name, updated_at, n_positions,
       CAST((SELECT count(*) FROM (SELECT unnest(range(n_positions)) AS i) t
             WHERE json_extract_string(body, '$.positions[' || i || '].role.title') = 'Councillor') AS INTEGER)
         AS n_seat_positions
FROM valid
"""

PROFILE_UPSERT_SQL = _CHAIN + """
SELECT member_id, given_name, family_name, updated_at, loaded_at, file_path, n_positions FROM current_rows
"""

POSITION_FLATTEN_SQL = _CHAIN + "SELECT * FROM positions"
TERM_CALENDAR_SQL = _CHAIN + "SELECT * FROM calendar"
SERVICE_PERIODS_SQL = _CHAIN + "SELECT * FROM service_periods"
IMPUTED_PERIODS_SQL = _CHAIN + "SELECT * FROM imputed"
COHORT_BOUNDS_SQL = _CHAIN + """
SELECT coalesce(f.term_no, l.term_no) AS term_no, f.first_start, l.last_end
FROM cohort_first f FULL JOIN cohort_last l ON f.term_no = l.term_no
"""
CONCURRENCY_SWEEP_SQL = _CHAIN + "SELECT * FROM sweep"
OVER_CAPACITY_POINTS_SQL = _CHAIN + "SELECT * FROM points"
OVERLAP_REPORT_SQL = _CHAIN + """
SELECT pt.group_key, pt.date, pt.concurrent, i.entity_id, i.family_name, i.start_date, i.end_date,
       i.first_term, i.last_term, i.start_imputed, i.end_imputed
FROM points pt LEFT JOIN imputed i
  ON i.group_key = pt.group_key AND i.start_date <= pt.date AND pt.date <= i.end_date
"""
VACANCY_REPORT_SQL = _CHAIN + """
, shifted AS (
  SELECT group_key, start_date AS date, 1 AS delta, entity_id, period_no FROM imputed
  WHERE group_key IS NOT NULL AND start_date IS NOT NULL
  UNION ALL
  SELECT group_key, end_date - 1 AS date, -1 AS delta, entity_id, period_no FROM imputed
  WHERE group_key IS NOT NULL AND end_date IS NOT NULL
), swept AS (
  SELECT group_key, date, sum(delta) OVER (PARTITION BY group_key ORDER BY date, delta, entity_id, period_no
                                           ROWS UNBOUNDED PRECEDING) AS concurrent
  FROM shifted
)
SELECT group_key, date, CAST(concurrent AS BIGINT) AS concurrent FROM swept
WHERE concurrent = 0 AND date > DATE '1914-01-01'
  AND date <> (SELECT max(term_end) FROM calendar) - 1
"""
ACTIVE_ON_DATE_SQL = _CHAIN + """
SELECT group_key, entity_id, period_no, family_name, start_date, end_date FROM imputed
WHERE start_date <= DATE '2024-04-11' AND DATE '2024-04-11' <= end_date
"""
DEPARTURE_REASON_COUNTS_SQL = _CHAIN + """
SELECT departure_reason, count(*) AS positions FROM positions GROUP BY departure_reason
"""
TERM_HEADCOUNT_SQL = _CHAIN + """
SELECT term_no, count(*) AS positions, count(DISTINCT entity_id) AS members FROM positions GROUP BY term_no
"""
MEMBER_SERVICE_SUMMARY_SQL = _CHAIN + """
SELECT entity_id, any_value(family_name) AS family_name, count(*) AS periods,
       count(DISTINCT group_key) AS regions, min(start_date) AS first_start, max(end_date) AS last_end,
       CAST(sum(end_date - start_date) AS BIGINT) AS days_served
FROM imputed GROUP BY entity_id
"""
REGION_FIRST_TERMS_SQL = _CHAIN + """
SELECT group_key, min(first_term) AS first_term, max(last_term) AS last_term,
       min(start_date) AS first_start, count(*) AS periods, count(DISTINCT entity_id) AS members
FROM imputed WHERE group_key IS NOT NULL GROUP BY group_key
"""
LONGEST_PERIODS_TOP_K_SQL = _CHAIN + """
SELECT group_key, CAST(rk AS INTEGER) AS rank, entity_id, period_no, days FROM (
  SELECT group_key, entity_id, period_no, CAST(end_date - start_date AS INTEGER) AS days,
         row_number() OVER (PARTITION BY group_key ORDER BY end_date - start_date DESC, start_date,
                            entity_id, period_no) AS rk
  FROM imputed WHERE group_key IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL)
WHERE rk <= 3
"""
MEMBER_RETURN_GAPS_SQL = _CHAIN + """
SELECT b.entity_id, b.period_no, CAST(b.start_date - a.end_date AS INTEGER) AS gap_days,
       b.group_key IS NOT DISTINCT FROM a.group_key AS same_group
FROM imputed b JOIN imputed a ON a.entity_id = b.entity_id AND a.period_no = b.period_no - 1
"""

PERIOD_BOUNDARY_EVENTS_SQL = _CHAIN + """
SELECT group_key, entity_id, period_no, 'start' AS kind, start_date AS date FROM imputed
UNION ALL
SELECT group_key, entity_id, period_no, 'end' AS kind, end_date AS date FROM imputed
"""
TERM_DATE_CONFLICTS_SQL = _CHAIN + """
, pairs AS (
  SELECT term_no, term_start, term_end, count(*) AS positions FROM positions
  GROUP BY term_no, term_start, term_end
)
SELECT p.term_no, p.term_start, p.term_end, p.positions,
       EXISTS (SELECT 1 FROM term_fixes f WHERE f.term_no = p.term_no) AS fixed
FROM pairs p
WHERE (SELECT count(*) FROM pairs q WHERE q.term_no IS NOT DISTINCT FROM p.term_no) > 1
"""
MISSING_REGION_POSITIONS_SQL = _CHAIN + """
SELECT entity_id, position_no, term_no FROM positions WHERE group_key IS NULL
"""
REPEATED_TERM_POSITIONS_SQL = _CHAIN + """
SELECT entity_id, term_no, count(*) AS positions FROM positions GROUP BY entity_id, term_no
HAVING count(*) > 1
"""
REVERSED_PERIODS_SQL = _CHAIN + """
SELECT entity_id, period_no, group_key, start_date, end_date,
       CASE WHEN end_date < start_date THEN 'reversed' ELSE 'zero_length' END AS kind
FROM imputed WHERE end_date <= start_date
"""
COHORT_START_OUTLIERS_SQL = _CHAIN + """
SELECT o.entity_id, o.period_no, o.first_term, o.start_date, o.term_start,
       CAST(o.term_start - o.start_date AS INTEGER) AS days_early,
       (SELECT count(*) FROM imputed i WHERE i.first_term = o.first_term AND i.start_imputed
          AND i.start_date = o.start_date) AS spread
FROM imputed o
WHERE NOT o.start_imputed AND o.term_start IS NOT NULL AND o.term_start - o.start_date > 365
"""
IMPUTATION_SUMMARY_SQL = _CHAIN + """
, terms AS (SELECT first_term AS term_no FROM imputed WHERE first_term IS NOT NULL
            UNION SELECT last_term FROM imputed WHERE last_term IS NOT NULL)
SELECT t.term_no,
       (SELECT count(*) FROM imputed i WHERE i.first_term = t.term_no) AS starting,
       (SELECT count(*) FROM imputed i WHERE i.first_term = t.term_no AND i.start_imputed) AS starts_imputed,
       (SELECT count(*) FROM imputed i WHERE i.last_term = t.term_no) AS ending,
       (SELECT count(*) FROM imputed i WHERE i.last_term = t.term_no AND i.end_imputed) AS ends_imputed
FROM terms t
"""
REGION_TERM_COUNTS_SQL = _CHAIN + """
SELECT group_key, CAST(t AS INTEGER) AS term_no, count(DISTINCT entity_id) AS members
FROM (SELECT group_key, entity_id, unnest(range(first_term, last_term + 1)) AS t FROM imputed
      WHERE group_key IS NOT NULL AND first_term IS NOT NULL AND last_term IS NOT NULL)
GROUP BY group_key, t
"""
MULTI_REGION_MEMBERS_SQL = _CHAIN + """
SELECT entity_id, any_value(family_name) AS family_name, count(DISTINCT group_key) AS regions,
       list_sort(list(DISTINCT group_key)) AS groups
FROM imputed WHERE group_key IS NOT NULL GROUP BY entity_id HAVING count(DISTINCT group_key) > 1
"""
CO_SERVICE_PAIRS_SQL = _CHAIN + """
, known AS (SELECT * FROM imputed WHERE group_key IS NOT NULL AND start_date IS NOT NULL
            AND end_date IS NOT NULL)
SELECT a.group_key, a.entity_id AS entity_a, a.period_no AS period_a, b.entity_id AS entity_b,
       b.period_no AS period_b,
       CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1 AS INTEGER) AS shared_days
FROM known a JOIN known b ON a.group_key = b.group_key
 AND (a.entity_id < b.entity_id OR (a.entity_id = b.entity_id AND a.period_no < b.period_no))
 AND a.start_date <= b.end_date AND b.start_date <= a.end_date
"""
_DAYS = """
, known AS (SELECT * FROM imputed WHERE group_key IS NOT NULL AND start_date IS NOT NULL
            AND end_date IS NOT NULL)
, ranges AS (SELECT group_key, min(start_date) AS lo, max(end_date) AS hi FROM known GROUP BY group_key)
, days AS (SELECT group_key, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d, hi
           FROM ranges)
"""
OVER_CAPACITY_SPANS_SQL = _CHAIN + _DAYS + """
, counted AS (
  SELECT d.group_key, d.d, (SELECT count(*) FROM known k WHERE k.group_key = d.group_key
                              AND k.start_date <= d.d AND d.d <= k.end_date) AS n
  FROM days d
), hot AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY group_key ORDER BY d) AS INTEGER) AS grp
           FROM counted WHERE n > 2)
SELECT group_key, min(d) AS span_start, max(d) AS span_end, CAST(count(*) AS INTEGER) AS days,
       max(n) AS max_concurrent
FROM hot GROUP BY group_key, grp
"""
VACANCY_SPELLS_SQL = _CHAIN + _DAYS + """
, counted AS (
  SELECT d.group_key, d.d, d.hi, (SELECT count(*) FROM known k WHERE k.group_key = d.group_key
                                    AND k.start_date <= d.d AND d.d < k.end_date) AS n
  FROM days d
), empty AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY group_key ORDER BY d) AS INTEGER) AS grp
             FROM counted WHERE n = 0 AND d < hi)
SELECT group_key, min(d) AS spell_start, max(d) AS spell_end, CAST(count(*) AS INTEGER) AS days
FROM empty GROUP BY group_key, grp
"""
PROFILE_QUALITY_REPORT_SQL = _CHAIN + """
, raw AS (SELECT CAST(CAST(loaded_at AS TIMESTAMP) AS DATE) AS load_date, count(*) AS n FROM profile_docs GROUP BY 1)
, dist AS (SELECT CAST(loaded_at AS DATE) AS load_date,
                  count(*) FILTER (WHERE reason = 'null') AS null_bodies,
                  count(*) FILTER (WHERE reason = 'empty') AS empty_bodies,
                  count(*) FILTER (WHERE reason = 'malformed') AS malformed,
                  count(*) FILTER (WHERE reason IS NULL) AS valid, count(*) AS distinct_rows
           FROM classified GROUP BY 1)
SELECT r.load_date, r.n AS rows, r.n - d.distinct_rows AS repeats, d.null_bodies, d.empty_bodies,
       d.malformed, d.valid
FROM raw r JOIN dist d ON r.load_date = d.load_date
"""
PROFILE_REVISION_LOG_SQL = _CHAIN + """
, flagged AS (
  SELECT v.*, v.updated_at < (SELECT max(e.updated_at) FROM valid e WHERE e.member_id = v.member_id
                                AND e.loaded_at < v.loaded_at) AS late
  FROM valid v
)
SELECT member_id, count(DISTINCT body) AS versions, min(updated_at) AS first_updated,
       max(updated_at) AS last_updated, count(*) FILTER (WHERE late) AS late_arrivals
FROM flagged GROUP BY member_id HAVING count(DISTINCT body) > 1
"""
TERM_CALENDAR_GAPS_SQL = _CHAIN + """
SELECT a.term_no, a.term_end, b.term_start AS next_term_start,
       CAST(b.term_start - a.term_end AS INTEGER) AS gap_days
FROM bounds a JOIN bounds b ON b.term_no = a.term_no + 1
WHERE a.term_end IS DISTINCT FROM b.term_start
"""

#: Job name -> reference SQL.
REFERENCE_SQL = {
    "profile_ingest": PROFILE_INGEST_SQL,
    "profile_upsert": PROFILE_UPSERT_SQL,
    "position_flatten": POSITION_FLATTEN_SQL,
    "term_calendar": TERM_CALENDAR_SQL,
    "service_periods": SERVICE_PERIODS_SQL,
    "imputed_periods": IMPUTED_PERIODS_SQL,
    "cohort_bounds": COHORT_BOUNDS_SQL,
    "concurrency_sweep": CONCURRENCY_SWEEP_SQL,
    "over_capacity_points": OVER_CAPACITY_POINTS_SQL,
    "overlap_report": OVERLAP_REPORT_SQL,
    "vacancy_report": VACANCY_REPORT_SQL,
    "active_on_date": ACTIVE_ON_DATE_SQL,
    "departure_reason_counts": DEPARTURE_REASON_COUNTS_SQL,
    "term_headcount": TERM_HEADCOUNT_SQL,
    "member_service_summary": MEMBER_SERVICE_SUMMARY_SQL,
    "region_first_terms": REGION_FIRST_TERMS_SQL,
    "longest_periods_top_k": LONGEST_PERIODS_TOP_K_SQL,
    "member_return_gaps": MEMBER_RETURN_GAPS_SQL,
    "period_boundary_events": PERIOD_BOUNDARY_EVENTS_SQL,
    "term_date_conflicts": TERM_DATE_CONFLICTS_SQL,
    "missing_region_positions": MISSING_REGION_POSITIONS_SQL,
    "repeated_term_positions": REPEATED_TERM_POSITIONS_SQL,
    "reversed_periods": REVERSED_PERIODS_SQL,
    "cohort_start_outliers": COHORT_START_OUTLIERS_SQL,
    "imputation_summary": IMPUTATION_SUMMARY_SQL,
    "region_term_counts": REGION_TERM_COUNTS_SQL,
    "multi_region_members": MULTI_REGION_MEMBERS_SQL,
    "co_service_pairs": CO_SERVICE_PAIRS_SQL,
    "over_capacity_spans": OVER_CAPACITY_SPANS_SQL,
    "vacancy_spells": VACANCY_SPELLS_SQL,
    "profile_quality_report": PROFILE_QUALITY_REPORT_SQL,
    "profile_revision_log": PROFILE_REVISION_LOG_SQL,
    "term_calendar_gaps": TERM_CALENDAR_GAPS_SQL,
}
