"""Reference SQL (DuckDB dialect) for the chronology jobs, used by the tests as an independent
statement of what each job returns. DuckDB's regular expressions have no lookaround, so the
member-cell patterns are written with capture groups and, for the footnote marker, with a token
list: a marker is the first digit run that is not a single digit followed by "st", and a run
followed by "st" loses its last digit.
"""

_CHAIN = r"""
WITH words AS (SELECT * FROM page_words),
last_page AS (SELECT doc_id, max(page) AS lp FROM words GROUP BY doc_id),
body AS (SELECT w.* FROM words w JOIN last_page l USING (doc_id) WHERE w.page < l.lp),
grouped AS (SELECT doc_id, page, y, string_agg(text, '' ORDER BY word_no) AS joined
            FROM body GROUP BY doc_id, page, y),
heads AS (SELECT doc_id, page, y, CAST(regexp_extract(joined, '\d{4}') AS INTEGER) AS hy
          FROM grouped WHERE regexp_full_match(joined, '\**\d{4}\**')),
headed AS (
  SELECT b.*, last_value(h.hy IGNORE NULLS) OVER (PARTITION BY b.doc_id ORDER BY b.page, b.word_no
                                                  ROWS UNBOUNDED PRECEDING) AS start_year
  FROM body b LEFT JOIN heads h USING (doc_id, page, y)),
kept AS (SELECT * FROM headed WHERE start_year IS NOT NULL AND font_name <> 'Serif-Bold' AND text <> '*'),
stripped AS (SELECT doc_id, page, word_no, x, y, text, font_size, start_year FROM (
               SELECT *, max(y) OVER (PARTITION BY doc_id, page) AS bottom FROM kept) WHERE y <> bottom),
stepped AS (SELECT *, lag(y) OVER (PARTITION BY doc_id, page ORDER BY y, x, word_no) AS prev_y FROM stripped),
numbered AS (SELECT *, sum(CASE WHEN prev_y IS NULL OR y - prev_y > 3 THEN 1 ELSE 0 END)
                         OVER (PARTITION BY doc_id, page ORDER BY y, x, word_no ROWS UNBOUNDED PRECEDING) AS ln
             FROM stepped),
lined AS (SELECT *, CAST(round_even(avg(y) OVER (PARTITION BY doc_id, page, ln), 0) AS INTEGER) AS line_y
          FROM numbered),
fn_lines AS (SELECT doc_id, page, line_y, string_agg(text, ' ' ORDER BY x, word_no) AS t FROM lined
             WHERE NOT coalesce(font_size IN (12.0, 7.92), false) GROUP BY doc_id, page, line_y),
fn_numbered AS (SELECT *, sum(CASE WHEN regexp_matches(t, '^\d+ ') THEN 1 ELSE 0 END)
                            OVER (PARTITION BY doc_id ORDER BY page, line_y ROWS UNBOUNDED PRECEDING) AS fno
                FROM fn_lines),
footnotes AS (SELECT doc_id, CAST(fno AS BIGINT) AS footnote_no, string_agg(t, ' ' ORDER BY page, line_y) AS footnote
              FROM fn_numbered GROUP BY doc_id, fno),
cells AS (SELECT *, CASE WHEN x < 144 THEN 'start_md' WHEN x >= 414 AND NOT contains(text, ')') THEN 'end_text'
                         ELSE 'member' END AS cell
          FROM lined WHERE font_size IN (12.0, 7.92)),
body_lines AS (
  SELECT doc_id, page, line_y, min(start_year) AS start_year,
         string_agg(text, ' ' ORDER BY x, word_no) FILTER (WHERE cell = 'start_md') AS start_md,
         string_agg(text, ' ' ORDER BY x, word_no) FILTER (WHERE cell = 'member') AS member,
         string_agg(text, ' ' ORDER BY x, word_no) FILTER (WHERE cell = 'end_text') AS end_text
  FROM cells GROUP BY doc_id, page, line_y),
with_next AS (SELECT *, lead(member) OVER (PARTITION BY doc_id ORDER BY page, line_y) AS next_member
              FROM body_lines),
records AS (SELECT doc_id, page, line_y, start_year, start_md, member, end_text,
                   CASE WHEN regexp_matches(next_member, '^\(.+') THEN next_member END AS note
            FROM with_next WHERE member IS NOT NULL AND NOT regexp_matches(member, '^\(.+')),
tokens AS (SELECT *, regexp_extract_all(member, '\d+(?:st)?|\D+') AS toks FROM records),
marked AS (SELECT *, list_position(list_transform(toks, lambda t: regexp_full_match(t, '\d+(st)?')
                                                        AND NOT regexp_full_match(t, '\dst')), true) AS k
           FROM tokens),
members AS (
  SELECT doc_id, page, line_y,
         trim(regexp_replace(regexp_replace(
           CASE WHEN k IS NULL OR k = 0 THEN member ELSE array_to_string(list_transform(toks, lambda t, i:
             CASE WHEN i <> k THEN t WHEN ends_with(t, 'st') THEN right(t, 3) ELSE '' END), '') END,
           '\(.+\)', ''), '\s+', ' ', 'g')) AS raw_name,
         nullif(regexp_extract(member, '\(([^(]+)-[A-Z]{2}\)', 1), '') AS party,
         nullif(regexp_extract(member, '-([A-Z]{2})\)', 1), '') AS state,
         CASE WHEN k IS NULL OR k = 0 THEN NULL
              WHEN ends_with(toks[k], 'st') THEN TRY_CAST(left(toks[k], length(toks[k]) - 3) AS INTEGER)
              ELSE TRY_CAST(toks[k] AS INTEGER) END AS marker
  FROM marked),
member_parse AS (SELECT m.doc_id, m.page, m.line_y, coalesce(f.right_name, m.raw_name) AS name, m.party,
                        m.state, m.marker
                 FROM members m LEFT JOIN name_fixes f ON f.wrong_name = m.raw_name),
filled AS (SELECT *, last_value(start_md IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY page, line_y
                                                             ROWS UNBOUNDED PRECEDING) AS md
           FROM records),
table_rows AS (
  SELECT f.doc_id, f.page, f.line_y, p.name AS member, p.party, p.state, f.start_year,
         split_part(f.md, ' ', 1) AS start_month,
         CASE WHEN contains(f.md, ' ') THEN substr(f.md, strpos(f.md, ' ') + 1) END AS start_day,
         {mdy_start} AS start_date, {mdy_end} AS end_date, f.note, fn.footnote
  FROM filled f JOIN member_parse p USING (doc_id, page, line_y)
  LEFT JOIN footnotes fn ON fn.doc_id = f.doc_id AND fn.footnote_no = p.marker)
"""

_MONTH = """CASE lower(regexp_extract({t}, '^\\s*([A-Za-z]+)\\.?\\s+(\\d{{1,2}})(?:,\\s*|\\s+)(\\d{{4}})\\s*$', 1))
  WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2
  WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4 WHEN 'may' THEN 5
  WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7 WHEN 'august' THEN 8
  WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9 WHEN 'sept' THEN 9
  WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11
  WHEN 'december' THEN 12 WHEN 'dec' THEN 12 END"""


def _mdy(text: str) -> str:
    pattern = "'^\\s*([A-Za-z]+)\\.?\\s+(\\d{1,2})(?:,\\s*|\\s+)(\\d{4})\\s*$'"
    month = _MONTH.format(t=text)
    return (f"TRY_CAST(printf('%s-%02d-%02d', regexp_extract({text}, {pattern}, 3), {month}, "
            f"TRY_CAST(regexp_extract({text}, {pattern}, 2) AS INTEGER)) AS DATE)")


CHAIN = _CHAIN.replace("{mdy_start}", _mdy("f.md || ', ' || CAST(f.start_year AS VARCHAR)")).replace(
    "{mdy_end}", _mdy("f.end_text"))

SECTION_HEADERS_SQL = CHAIN + "SELECT doc_id, word_no, page, start_year FROM headed"
STRIPPED_WORDS_SQL = CHAIN + "SELECT * FROM stripped"
DOCUMENT_LINES_SQL = CHAIN + "SELECT doc_id, page, word_no, line_y FROM lined"
CHRONOLOGY_FOOTNOTES_SQL = CHAIN + "SELECT * FROM footnotes"
CHRONOLOGY_RECORDS_SQL = CHAIN + "SELECT * FROM records"
MEMBER_CELL_PARSE_SQL = CHAIN + "SELECT * FROM member_parse"
CHRONOLOGY_TABLE_SQL = CHAIN + "SELECT * FROM table_rows"
CHRONOLOGY_DATE_AUDIT_SQL = CHAIN + """
SELECT r.doc_id, r.page, r.line_y, r.member, r.end_text FROM filled f JOIN records r USING (doc_id, page, line_y)
WHERE r.end_text IS NOT NULL AND """ + _mdy("r.end_text") + " IS NULL"
CHRONOLOGY_YEAR_COUNTS_SQL = CHAIN + """
SELECT doc_id, start_year, count(*) AS entries FROM table_rows GROUP BY doc_id, start_year
"""
CHRONOLOGY_PARTY_COUNTS_SQL = CHAIN + """
SELECT party, CAST(start_year - start_year % 10 AS INTEGER) AS decade, count(*) AS entries,
       count(DISTINCT doc_id) AS documents
FROM table_rows GROUP BY party, decade
"""
WORD_FONT_CENSUS_SQL = """
SELECT font_name, font_size, count(*) AS words, count(DISTINCT doc_id) AS documents
FROM page_words GROUP BY font_name, font_size
"""
DOCUMENT_SUMMARY_SQL = CHAIN + """
, base AS (SELECT doc_id, count(DISTINCT page) AS pages, count(*) AS words, max(page) AS last_page
           FROM page_words GROUP BY doc_id)
SELECT b.doc_id, b.pages, b.words, b.last_page,
       (SELECT count(*) FROM heads h WHERE h.doc_id = b.doc_id) AS headings,
       (SELECT count(*) FROM table_rows t WHERE t.doc_id = b.doc_id) AS entries
FROM base b
"""
FOOTNOTE_ORPHANS_SQL = CHAIN + """
, markers AS (SELECT DISTINCT doc_id, CAST(marker AS BIGINT) AS footnote_no FROM member_parse
              WHERE marker IS NOT NULL)
SELECT m.doc_id, m.footnote_no, 'missing_text' AS kind FROM markers m
WHERE NOT EXISTS (SELECT 1 FROM footnotes f WHERE f.doc_id = m.doc_id AND f.footnote_no = m.footnote_no)
UNION ALL
SELECT f.doc_id, f.footnote_no, 'unreferenced' AS kind FROM footnotes f
WHERE f.footnote_no >= 1
  AND NOT EXISTS (SELECT 1 FROM markers m WHERE m.doc_id = f.doc_id AND m.footnote_no = f.footnote_no)
"""

#: Job name -> reference SQL.
REFERENCE_SQL = {
    "section_headers": SECTION_HEADERS_SQL,
    "stripped_words": STRIPPED_WORDS_SQL,
    "document_lines": DOCUMENT_LINES_SQL,
    "chronology_footnotes": CHRONOLOGY_FOOTNOTES_SQL,
    "chronology_records": CHRONOLOGY_RECORDS_SQL,
    "member_cell_parse": MEMBER_CELL_PARSE_SQL,
    "chronology_table": CHRONOLOGY_TABLE_SQL,
    "chronology_date_audit": CHRONOLOGY_DATE_AUDIT_SQL,
    "chronology_year_counts": CHRONOLOGY_YEAR_COUNTS_SQL,
    "chronology_party_counts": CHRONOLOGY_PARTY_COUNTS_SQL,
    "word_font_census": WORD_FONT_CENSUS_SQL,
    "document_summary": DOCUMENT_SUMMARY_SQL,
    "footnote_orphans": FOOTNOTE_ORPHANS_SQL,
}
