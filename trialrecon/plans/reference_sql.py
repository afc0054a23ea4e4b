"""Reference SQL for the jobs, written for DuckDB over the export tables.

Each constant is one self-contained query over views named after the tables
(``task_rows``, ``obs_rows``, ``upload_files``, ...). They restate each job's
definition the plain way, without the rewrites the Spark jobs use for scale:
normalisation with a single window per file, and every statistic over the full
many-to-many matched detail. The tests run both and compare the results.
"""

from __future__ import annotations

from trialrecon.functions.text import TITLE_SEPARATOR, WHITESPACE
from trialrecon.spec import (
    NO_COMMENT,
    NO_CONFLICTS,
    OBSERVATIONS_ORIGIN,
    OBSERVATIONS_REASON,
    PROGRAM_MARKER,
    PROGRAM_SEPARATOR,
    TAG_SEPARATOR,
    TASKS_ORIGIN,
    TASKS_REASON,
)

_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def _trim(expr: str) -> str:
    return f"trim({expr}, {_WS})"


_NORMALIZED_TASKS = f"""
nt_rows AS (
    SELECT DISTINCT ON (file_id, row_no) file_id, row_no, title, note, description, tags
    FROM task_rows
),
nt_swap AS (
    SELECT file_id, row_no, note, tags,
        CASE WHEN coalesce(starts_with(description, '{PROGRAM_MARKER}'), false)
             THEN description ELSE title END AS title0,
        CASE WHEN coalesce(starts_with(description, '{PROGRAM_MARKER}'), false)
             THEN title ELSE description END AS description
    FROM nt_rows
),
nt_split AS (
    SELECT file_id, row_no, note, description,
        regexp_split_to_array(
            coalesce(CASE WHEN starts_with(title0, '{PROGRAM_MARKER}')
                          THEN substr(title0, {len(PROGRAM_MARKER) + 1}) ELSE title0 END, ''),
            '{TITLE_SEPARATOR}') AS pieces,
        CASE WHEN tags IS NULL THEN [NULL::VARCHAR] ELSE string_split(tags, '{TAG_SEPARATOR}') END AS teams
    FROM nt_swap
),
nt_pieces AS (
    SELECT *, unnest(generate_series(1, len(pieces))) AS i FROM nt_split
),
nt_kept AS (
    SELECT file_id, row_no, note, description, teams,
        CAST(i - 1 AS INTEGER) AS task_pos, {_trim('pieces[i]')} AS task
    FROM nt_pieces
    WHERE {_trim('pieces[i]')} <> ''
),
nt_teams AS (
    SELECT *, unnest(generate_series(1, len(teams))) AS j FROM nt_kept
),
normalized_tasks AS (
    SELECT file_id, row_no, CAST(j - 1 AS INTEGER) AS tag_pos, task_pos,
        teams[j] AS team, task, note, description
    FROM nt_teams
)"""


def _normalized_observations(source: str) -> str:
    return f"""
no_rows AS (
    SELECT DISTINCT ON (file_id, row_no) file_id, row_no, model, unit_id, warranty_end, program,
        CASE WHEN isnan(hours) THEN NULL ELSE hours END AS hours,
        reported_at,
        coalesce(comment, '{NO_COMMENT}') AS comment,
        CASE WHEN isnan(defect_hours) THEN NULL ELSE defect_hours END AS defect_hours
    FROM {source}
),
no_split AS (
    SELECT *, CASE WHEN program IS NULL THEN [NULL::VARCHAR]
                   ELSE string_split(program, '{PROGRAM_SEPARATOR}') END AS programs
    FROM no_rows
),
no_pieces AS (
    SELECT *, unnest(generate_series(1, len(programs))) AS k FROM no_split
),
no_exploded AS (
    SELECT file_id, row_no, CAST(k - 1 AS INTEGER) AS prog_pos, model, unit_id, warranty_end,
        programs[k] AS program, hours, reported_at, comment, defect_hours
    FROM no_pieces
),
normalized_observations AS (
    SELECT file_id, row_no, prog_pos, model,
        last_value(unit_id IGNORE NULLS) OVER w AS unit_id,
        warranty_end,
        last_value(program IGNORE NULLS) OVER w AS program,
        hours, reported_at, comment, defect_hours
    FROM no_exploded
    WINDOW w AS (PARTITION BY file_id ORDER BY row_no, prog_pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""


def _detail(program_expr: str, join_expr: str) -> str:
    return f"""
matched_detail AS (
    SELECT t.file_id, t.row_no, t.tag_pos, t.task_pos, t.team, t.task, t.note, t.description,
        o.file_id AS obs_file_id, o.row_no AS obs_row_no, o.prog_pos AS obs_prog_pos,
        o.model, o.unit_id, o.warranty_end, {program_expr} AS program, o.hours, o.reported_at,
        o.comment, o.defect_hours
    FROM normalized_tasks t JOIN normalized_observations o ON t.task = {join_expr}
    WHERE t.team IS NOT NULL AND {_trim(program_expr)} <> ''
)"""


_MATCHED = _detail("o.program", "o.program")
_MATCHED_TRIMMED = _detail(_trim("o.program"), _trim("o.program"))

_LATEST_DELIVERIES = """
deliveries AS (
    SELECT file_id,
        row_number() OVER (PARTITION BY file_name ORDER BY loaded_at, file_id) AS delivery_no,
        count(*) OVER (PARTITION BY file_name) AS deliveries
    FROM upload_files WHERE kind = 'observations'
),
latest_rows AS (
    SELECT * FROM obs_rows
    WHERE file_id NOT IN (SELECT file_id FROM deliveries WHERE delivery_no < deliveries)
)"""

_BASE = "WITH " + _NORMALIZED_TASKS + "," + _normalized_observations("obs_rows")
_BASE_MATCHED = _BASE + "," + _MATCHED

_PROGRESS_BODY = f"""
unit_peaks AS (
    SELECT team, program, unit_id, max(hours) AS peak_hours
    FROM matched_detail WHERE unit_id IS NOT NULL GROUP BY ALL
),
group_units AS (
    SELECT team, program, count(DISTINCT unit_id) AS unit_count FROM matched_detail GROUP BY ALL
),
group_hours AS (
    SELECT team, program, round_even(avg(peak_hours) * 10, 0) / 10 AS avg_hours
    FROM unit_peaks GROUP BY ALL
),
group_notes AS (
    SELECT team, program,
        arg_min(note, (file_id, row_no, tag_pos, task_pos, obs_file_id, obs_row_no, obs_prog_pos))
            FILTER (WHERE note IS NOT NULL) AS note
    FROM matched_detail GROUP BY ALL
),
progress AS (
    SELECT u.team, u.program, u.unit_count, h.avg_hours,
        CAST(nullif(regexp_extract(n.note, '([0-9]+)', 1), '') AS DOUBLE) AS target_hours
    FROM group_units u
    JOIN group_hours h USING (team, program)
    JOIN group_notes n USING (team, program)
    WHERE u.unit_count > 0
)
SELECT team, program, unit_count, avg_hours, target_hours,
    CASE WHEN target_hours IS NULL OR target_hours = 0 THEN NULL
         ELSE round_even(avg_hours / target_hours * 100, 0) END AS progress_pct
FROM progress"""

PROGRAM_PROGRESS_SQL = _BASE_MATCHED + "," + _PROGRESS_BODY

PROGRAM_PROGRESS_TRIMMED_SQL = _BASE + "," + _MATCHED_TRIMMED + "," + _PROGRESS_BODY

CURRENT_PROGRAM_PROGRESS_SQL = (
    "WITH "
    + _LATEST_DELIVERIES
    + ","
    + _NORMALIZED_TASKS
    + ","
    + _normalized_observations("latest_rows")
    + ","
    + _MATCHED
    + ","
    + _PROGRESS_BODY
)

_COLOUR = """printf('#%02x%02x%02x',
        150 + h % 101, 150 + (h // 100) % 101, 150 + (h // 10000) % 101)"""

TEAM_PROGRESS_HEADER_SQL = (
    "WITH pp AS ("
    + PROGRAM_PROGRESS_SQL
    + f""")
SELECT team,
    CAST(row_number() OVER (PARTITION BY team ORDER BY program) AS INTEGER) AS position,
    program, {_COLOUR} AS colour, unit_count, avg_hours, progress_pct
FROM (SELECT *, ('0x' || substr(md5(program), 1, 15))::BIGINT AS h FROM pp)"""
)

KEY_COLOR_SQL = (
    _BASE_MATCHED
    + f"""
SELECT program, {_COLOUR} AS colour
FROM (SELECT DISTINCT program, ('0x' || substr(md5(program), 1, 15))::BIGINT AS h FROM matched_detail)"""
)

NORMALIZE_TASKS_SQL = "WITH " + _NORMALIZED_TASKS + "\nSELECT * FROM normalized_tasks"

NORMALIZE_OBSERVATIONS_SQL = (
    "WITH " + _normalized_observations("obs_rows") + "\nSELECT * FROM normalized_observations"
)

UNITS_PER_PROGRAM_SQL = (
    _BASE_MATCHED
    + "\nSELECT team, program, count(DISTINCT unit_id) AS unit_count FROM matched_detail GROUP BY ALL"
)

PEAK_HOURS_PER_UNIT_SQL = (
    _BASE_MATCHED
    + """
SELECT team, program, unit_id, max(hours) AS peak_hours
FROM matched_detail WHERE unit_id IS NOT NULL GROUP BY ALL"""
)

MEAN_PEAK_HOURS_SQL = (
    _BASE_MATCHED
    + """
SELECT team, program, round_even(avg(peak_hours) * 10, 0) / 10 AS avg_hours
FROM (SELECT team, program, unit_id, max(hours) AS peak_hours
      FROM matched_detail WHERE unit_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""
)

FIRST_TARGET_NOTE_SQL = (
    _BASE_MATCHED
    + """
SELECT team, program, note,
    CAST(nullif(regexp_extract(note, '([0-9]+)', 1), '') AS DOUBLE) AS target_hours
FROM (
    SELECT team, program,
        arg_min(note, (file_id, row_no, tag_pos, task_pos, obs_file_id, obs_row_no, obs_prog_pos))
            FILTER (WHERE note IS NOT NULL) AS note
    FROM matched_detail GROUP BY ALL
)"""
)

_MERGED = """
merged AS (
    SELECT t.team, o.program, o.unit_id
    FROM normalized_tasks t LEFT JOIN normalized_observations o ON t.task = o.program
)"""

TEAM_STATISTICS_SQL = (
    _BASE
    + ","
    + _MERGED
    + """
SELECT team, program_count, unit_count,
    CASE WHEN sum(program_count) OVER () = 0 THEN NULL
         ELSE program_count * 100.0 / sum(program_count) OVER () END AS share_pct
FROM (
    SELECT team, count(DISTINCT program) AS program_count, count(DISTINCT unit_id) AS unit_count
    FROM merged WHERE team IS NOT NULL GROUP BY team
)"""
)

OVERALL_TOTALS_SQL = (
    _BASE
    + """
SELECT (SELECT count(DISTINCT unit_id) FROM normalized_observations) AS total_units,
       (SELECT count(DISTINCT task) FROM normalized_tasks) AS total_programs"""
)

_KEYS = f"""
obs_keys AS (
    SELECT DISTINCT {_trim('program')} AS k FROM normalized_observations
    WHERE program IS NOT NULL AND {_trim('program')} <> ''
),
task_keys AS (SELECT DISTINCT task AS k FROM normalized_tasks)"""

CONFLICT_LIST_SQL = (
    _BASE
    + ","
    + _KEYS
    + f"""
SELECT '{TASKS_ORIGIN}' AS origin, '{TASKS_REASON}' AS reason, file_id, row_no,
    side_pos, task, team, note, description,
    NULL::VARCHAR AS unit_id, NULL::VARCHAR AS model, NULL::DOUBLE AS hours, NULL::VARCHAR AS comment
FROM (SELECT *, row_number() OVER (PARTITION BY file_id, row_no ORDER BY tag_pos, task_pos) - 1 AS side_pos
      FROM normalized_tasks)
WHERE task NOT IN (SELECT k FROM obs_keys)
UNION ALL
SELECT '{OBSERVATIONS_ORIGIN}', '{OBSERVATIONS_REASON}', file_id, row_no, prog_pos, program,
    NULL, NULL, NULL, unit_id, model, hours, comment
FROM normalized_observations
WHERE {_trim('program')} <> '' AND {_trim('program')} NOT IN (SELECT k FROM task_keys)"""
)

CONFLICT_STATUS_SQL = f"""
SELECT conflict_count, CASE WHEN conflict_count = 0 THEN '{NO_CONFLICTS}' END AS status
FROM (SELECT count(*) AS conflict_count FROM ({CONFLICT_LIST_SQL}))"""

TASKS_WITHOUT_OBSERVATIONS_SQL = (
    _BASE
    + ","
    + _KEYS
    + """
SELECT * FROM normalized_tasks WHERE task NOT IN (SELECT k FROM obs_keys)"""
)

SILENT_MISMATCH_ROWS_SQL = (
    _BASE
    + ","
    + _KEYS
    + f"""
SELECT file_id, row_no, prog_pos, program, {_trim('program')} AS trimmed_program, unit_id
FROM normalized_observations
WHERE program IS NOT NULL
  AND program NOT IN (SELECT k FROM task_keys)
  AND {_trim('program')} <> ''
  AND {_trim('program')} IN (SELECT k FROM task_keys)"""
)

DISTINCT_KEYS_SQL = (
    _BASE
    + f"""
, sides AS (
    SELECT 'tasks' AS side, task AS key, count(*) AS rows FROM normalized_tasks
    WHERE task IS NOT NULL AND task <> '' GROUP BY ALL
    UNION ALL
    SELECT 'observations', {_trim('program')}, count(*) FROM normalized_observations
    WHERE program IS NOT NULL AND {_trim('program')} <> '' GROUP BY ALL
)
SELECT side, key, rows, count(*) OVER (PARTITION BY key) > 1 AS on_both_sides FROM sides"""
)

TEAM_TAG_VARIANTS_SQL = (
    "WITH "
    + _NORMALIZED_TASKS
    + f"""
SELECT team, rows, trimmed, count(*) OVER (PARTITION BY trimmed) AS variants
FROM (SELECT team, count(*) AS rows, lower({_trim('team')}) AS trimmed
      FROM normalized_tasks WHERE team IS NOT NULL GROUP BY team)"""
)

DROPPED_TASK_ROWS_SQL = (
    "WITH "
    + _NORMALIZED_TASKS
    + """
SELECT r.file_id, r.row_no, r.title, r.description, r.tags
FROM nt_rows r ANTI JOIN normalized_tasks t USING (file_id, row_no)"""
)

TARGET_HOURS_PARSE_SQL = """
SELECT note, count(*) AS rows,
    CAST(nullif(regexp_extract(note, '([0-9]+)', 1), '') AS DOUBLE) AS target_hours
FROM task_rows WHERE note IS NOT NULL GROUP BY note"""

UNFILLED_OBSERVATION_ROWS_SQL = (
    "WITH "
    + _normalized_observations("obs_rows")
    + """
SELECT file_id, count(*) AS rows,
    count(*) FILTER (WHERE unit_id IS NULL) AS no_unit,
    count(*) FILTER (WHERE program IS NULL) AS no_program
FROM normalized_observations GROUP BY file_id
HAVING count(*) FILTER (WHERE unit_id IS NULL) > 0 OR count(*) FILTER (WHERE program IS NULL) > 0"""
)

FILE_TYPE_FILTER_SQL = """
SELECT file_id, file_name, ends_with(lower(file_name), '.xlsx') AS accepted FROM upload_files"""

REDELIVERED_FILES_SQL = """
SELECT file_id, file_name, loaded_at, delivery_no, deliveries, delivery_no = deliveries AS is_current
FROM (
    SELECT file_id, file_name, loaded_at,
        CAST(row_number() OVER (PARTITION BY file_name ORDER BY loaded_at, file_id) AS INTEGER) AS delivery_no,
        count(*) OVER (PARTITION BY file_name) AS deliveries
    FROM upload_files WHERE kind = 'observations'
) WHERE deliveries > 1"""

LATEST_DELIVERY_ROWS_SQL = "WITH " + _LATEST_DELIVERIES + "\nSELECT * FROM latest_rows"

TEAM_DETAIL_COUNTS_SQL = (
    _BASE_MATCHED
    + """
SELECT team, label, row_count, count(*) OVER (PARTITION BY label) > 1 AS label_shared
FROM (SELECT team, substring(replace(replace(replace(team, ':', ''), '\\', ''), '/', ''), 1, 31) AS label,
             count(*) AS row_count
      FROM matched_detail GROUP BY team)"""
)


TEAM_DETAIL_EXPORT_SQL = TEAM_DETAIL_COUNTS_SQL

# Raw workbooks ----------------------------------------------------------------

WORKBOOK_SCAN_SQL = """
SELECT file_id, row_no, col_no, value, kind FROM sheet_cells WHERE sheet_no = 1"""

_EXPANDED = """
cells1 AS (SELECT file_id, row_no, col_no, value, kind FROM sheet_cells WHERE sheet_no = 1),
merges1 AS (SELECT * FROM sheet_merges WHERE sheet_no = 1),
merge_rows AS (
    SELECT file_id, min_row, min_col, max_col,
        CAST(unnest(range(min_row, max_row + 1)) AS INTEGER) AS row_no
    FROM merges1
),
merge_cells AS (
    SELECT file_id, min_row, min_col, row_no,
        CAST(unnest(range(min_col, max_col + 1)) AS INTEGER) AS col_no
    FROM merge_rows
),
covered AS (
    SELECT p.file_id, p.row_no, p.col_no, c.value, c.kind
    FROM merge_cells p
    LEFT JOIN cells1 c ON c.file_id = p.file_id AND c.row_no = p.min_row AND c.col_no = p.min_col
),
expanded AS (
    SELECT * FROM covered
    UNION ALL
    SELECT c.* FROM cells1 c ANTI JOIN covered v USING (file_id, row_no, col_no)
)"""

MERGED_RANGE_EXPAND_SQL = "WITH " + _EXPANDED + "\nSELECT * FROM expanded"

_PROMOTED = f"""
headers AS (
    SELECT file_id, col_no, value AS header FROM expanded
    WHERE row_no = 1 AND {_trim('value')} <> ''
),
last_rows AS (SELECT file_id, max(row_no) AS last_row FROM expanded GROUP BY file_id),
data_rows AS (
    SELECT file_id, CAST(unnest(range(2, last_row + 1)) AS INTEGER) AS row_no FROM last_rows
),
promoted AS (
    SELECT r.file_id, r.row_no, h.col_no, h.header, e.value
    FROM data_rows r
    JOIN headers h USING (file_id)
    LEFT JOIN expanded e ON e.file_id = r.file_id AND e.row_no = r.row_no AND e.col_no = h.col_no
)"""

HEADER_PROMOTE_SQL = "WITH " + _EXPANDED + "," + _PROMOTED + "\nSELECT * FROM promoted"

HEADER_INVENTORY_SQL = (
    "WITH "
    + _EXPANDED
    + f"""
SELECT header_norm, count(DISTINCT file_id) AS file_count, list_sort(list(DISTINCT value)) AS variants
FROM (SELECT file_id, value, lower({_trim('value')}) AS header_norm FROM expanded WHERE row_no = 1)
WHERE header_norm <> ''
GROUP BY header_norm"""
)

_CHECK = f"""
check_files AS (SELECT file_id, kind FROM upload_files WHERE layout = 'cells'),
required AS (SELECT DISTINCT kind, lower({_trim('header')}) AS name FROM required_headers),
header_names AS (
    SELECT file_id, name, count(*) AS cells
    FROM (SELECT file_id, lower({_trim('value')}) AS name FROM expanded WHERE row_no = 1)
    WHERE name <> '' GROUP BY ALL
),
checked AS (
    SELECT f.file_id, f.kind,
        coalesce((SELECT list_sort(list(r.name)) FROM required r
                  WHERE r.kind = f.kind
                    AND r.name NOT IN (SELECT name FROM header_names n WHERE n.file_id = f.file_id)),
                 []::VARCHAR[]) AS missing_headers,
        coalesce((SELECT list_sort(list(n.name)) FROM header_names n
                  WHERE n.file_id = f.file_id AND n.cells >= 2), []::VARCHAR[]) AS duplicate_headers,
        (SELECT count(*) FROM header_names n
         WHERE n.file_id = f.file_id
           AND n.name NOT IN (SELECT r.name FROM required r WHERE r.kind = f.kind)) AS extra_headers
    FROM check_files f
)"""

REQUIRED_COLUMNS_CHECK_SQL = (
    "WITH "
    + _EXPANDED
    + ","
    + _CHECK
    + """
SELECT file_id, kind, missing_headers, duplicate_headers, extra_headers,
    len(missing_headers) = 0 AND len(duplicate_headers) = 0 AS passed
FROM checked"""
)

TYPED_TASK_CELLS_SQL = (
    "WITH "
    + _EXPANDED
    + ","
    + _PROMOTED
    + ","
    + _CHECK
    + f"""
, task_cells AS (
    SELECT p.file_id, p.row_no, lower({_trim('p.header')}) AS name,
        regexp_replace(p.value, '^(-?[0-9]+)\\.0+$', '\\1') AS value
    FROM promoted p
    WHERE p.file_id IN (SELECT file_id FROM checked
                        WHERE kind = 'tasks' AND len(missing_headers) = 0 AND len(duplicate_headers) = 0)
)
SELECT file_id, row_no,
    max(value) FILTER (WHERE name = 'title') AS title,
    max(value) FILTER (WHERE name = 'note') AS note,
    max(value) FILTER (WHERE name = 'description') AS description,
    max(value) FILTER (WHERE name = 'tags') AS tags
FROM task_cells GROUP BY file_id, row_no"""
)

WORKBOOK_FOLDER_INGEST_SQL = (
    "WITH "
    + _EXPANDED
    + ","
    + _PROMOTED
    + ","
    + _CHECK
    + f""",
audit AS (
    SELECT u.file_id, u.file_name, u.kind,
        ends_with(lower(u.file_name), '.xlsx') AS accepted_type,
        u.magic = '504b0304' AS readable,
        c.missing_headers, c.duplicate_headers
    FROM upload_files u JOIN checked c USING (file_id)
    WHERE u.layout = 'cells'
)
SELECT file_id, file_name, kind, accepted_type, readable,
    CASE WHEN readable THEN missing_headers END AS missing_headers,
    accepted_type AND readable AND len(missing_headers) = 0 AND len(duplicate_headers) = 0 AS passed,
    CASE WHEN accepted_type AND readable AND len(missing_headers) = 0 AND len(duplicate_headers) = 0
         THEN (SELECT count(DISTINCT row_no) FROM promoted p WHERE p.file_id = audit.file_id)
         ELSE 0 END AS data_rows
FROM audit"""
)

MATCHED_DETAIL_SQL = _BASE_MATCHED + "\nSELECT * FROM matched_detail"

MERGED_DETAIL_SQL = (
    _BASE
    + """
SELECT t.file_id, t.row_no, t.tag_pos, t.task_pos, t.team, t.task, t.note, t.description,
    o.file_id AS obs_file_id, o.row_no AS obs_row_no, o.prog_pos AS obs_prog_pos,
    o.model, o.unit_id, o.warranty_end, o.program, o.hours, o.reported_at, o.comment, o.defect_hours
FROM normalized_tasks t LEFT JOIN normalized_observations o ON t.task = o.program"""
)

# The columns of the merged table: (output name, input column) in output order,
# for the service-log map and the joined-detail map.
FORMAT_MAP = [
    ("Tractor model", "model"),
    ("Unit number", "unit_id"),
    ("Warranty end", "warranty_end"),
    ("Control duration, h", "note"),
    ("Operating hours", "hours"),
    ("Trial programme", "program"),
    ("Reported at", "reported_at"),
    ("Comment", "comment"),
    ("Defect found at, h", "defect_hours"),
    ("Programme developer", "developer"),
]
MERGED_COLUMNS = [
    ("Tractor model", "model"),
    ("Unit number", "unit_id"),
    ("Trial programme", "program"),
    ("Reported at", "reported_at"),
    ("Control duration, h", "note"),
    ("Operating hours", "hours"),
    ("Defect found at, h", "defect_hours"),
    ("Comment", "comment"),
    ("Warranty end", "warranty_end"),
    ("Team", "team"),
]


def _filled(column: str) -> str:
    value = f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END" if column in ("hours", "defect_hours") else column
    return (
        f"last_value({value} IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY row_no "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )


MAPPED_LOG_SQL = (
    "SELECT file_id, row_no, "
    + ", ".join(f'{_filled(old)} AS "{new}"' for new, old in FORMAT_MAP)
    + "\nFROM (SELECT DISTINCT ON (file_id, row_no) * FROM format_rows)"
)

MERGED_TABLE_SQL = (
    _BASE
    + """
, merged AS (
    SELECT t.file_id, t.row_no, t.tag_pos, t.task_pos, t.team, t.note,
        o.file_id AS obs_file_id, o.row_no AS obs_row_no, o.prog_pos AS obs_prog_pos,
        o.model, o.unit_id, o.warranty_end, o.program, o.hours, o.reported_at, o.comment, o.defect_hours
    FROM normalized_tasks t LEFT JOIN normalized_observations o ON t.task = o.program
)
SELECT file_id, row_no, tag_pos, task_pos, obs_file_id, obs_row_no, obs_prog_pos, """
    + ", ".join(f'{old} AS "{new}"' for new, old in MERGED_COLUMNS)
    + "\nFROM merged"
)

CURRENT_CONFLICTS_SQL = (
    "WITH "
    + _LATEST_DELIVERIES
    + ","
    + _NORMALIZED_TASKS
    + ","
    + _normalized_observations("latest_rows")
    + ","
    + _KEYS
    + CONFLICT_LIST_SQL[CONFLICT_LIST_SQL.index("\nSELECT"):]
)

FORMATTED_LOG_SQL = (
    "SELECT file_id, row_no, "
    + ", ".join(f"{_filled(old)} AS {'logged_at' if old == 'reported_at' else old}" for _, old in FORMAT_MAP)
    + "\nFROM (SELECT DISTINCT ON (file_id, row_no) * FROM format_rows)"
)

# Every moment of a programme is looked at on its own, with the peaks of all rows up to then.
TRIAL_COMPLETION_SQL = (
    _BASE_MATCHED
    + ", progress_rows AS ("
    + PROGRAM_PROGRESS_SQL[len(_BASE_MATCHED) + 1 :].replace("\nunit_peaks AS", "WITH unit_peaks AS", 1)
    + """),
readings AS (
    SELECT program, unit_id, reported_at AS moment, hours FROM normalized_observations
    WHERE program IS NOT NULL AND unit_id IS NOT NULL AND hours IS NOT NULL AND reported_at IS NOT NULL
),
peaks_then AS (
    SELECT m.program, m.moment, r.unit_id, max(r.hours) AS peak
    FROM (SELECT DISTINCT program, moment FROM readings) m
    JOIN readings r ON r.program = m.program AND r.moment <= m.moment
    GROUP BY ALL
),
means AS (
    SELECT program, moment, avg(peak) AS mean_peak, count(*) AS units FROM peaks_then GROUP BY ALL
)
SELECT p.team, p.program, p.target_hours, min(m.moment) AS reached_at, arg_min(m.units, m.moment) AS units_then
FROM progress_rows p LEFT JOIN means m ON m.program = p.program AND m.mean_peak >= p.target_hours
WHERE p.target_hours > 0
GROUP BY ALL"""
)

DEFECT_FREE_SHARE_SQL = (
    "WITH "
    + _normalized_observations("obs_rows")
    + f""",
ends AS (
    SELECT {_trim('program')} AS program, unit_id, min(defect_hours) AS defect, coalesce(min(defect_hours), max(hours)) AS hours
    FROM normalized_observations WHERE {_trim('program')} <> '' AND unit_id IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT d.program, d.hours, count(*) AS at_risk, count(*) FILTER (WHERE e.defect = d.hours) AS defects
    FROM (SELECT DISTINCT program, hours FROM ends WHERE defect IS NOT NULL) d
    JOIN ends e ON e.program = d.program AND e.hours >= d.hours
    GROUP BY ALL
)
SELECT s.program, s.hours, s.at_risk, s.defects, product(1 - t.defects / t.at_risk ORDER BY t.hours) AS defect_free_share
FROM steps s JOIN steps t ON t.program = s.program AND t.hours <= s.hours
GROUP BY ALL"""
)

TRACTOR_RECORDS_SQL = (
    "WITH "
    + _normalized_observations("obs_rows")
    + f""",
numbered AS (
    SELECT *, ltrim(regexp_replace({_trim('unit_id')}, '\\.0$', ''), '0') AS number FROM normalized_observations
)
SELECT number,
    list_sort(list(DISTINCT unit_id)) AS spellings,
    coalesce(list_sort(list(DISTINCT {_trim('model')}) FILTER (WHERE {_trim('model')} <> '')), []) AS models,
    coalesce(list_sort(list(DISTINCT {_trim('program')}) FILTER (WHERE {_trim('program')} <> '')), []) AS programs,
    max(hours) AS peak_hours, min(defect_hours) AS first_defect_hours,
    max(reported_at) AS last_logged_at, max(warranty_end) AS warranty_end
FROM numbered WHERE number <> '' GROUP BY number"""
)

_OBS_VALUES = ["comment", "defect_hours", "hours", "model", "program", "reported_at", "unit_id", "warranty_end"]


def _stored(side: str, column: str) -> str:
    value = f"{side}.{column}"
    return f"CASE WHEN isnan({value}) THEN NULL ELSE {value} END" if column in ("hours", "defect_hours") else value


REDELIVERY_CHANGES_SQL = (
    """WITH deliveries AS (
    SELECT file_id, lag(file_id) OVER (PARTITION BY file_name ORDER BY loaded_at, file_id) AS previous_file_id
    FROM upload_files WHERE kind = 'observations' AND layout = 'table'
),
stored AS (SELECT DISTINCT ON (file_id, row_no) * FROM obs_rows),
later AS (
    SELECT d.file_id AS later_id, d.previous_file_id AS earlier_id, s.* FROM deliveries d JOIN stored s USING (file_id)
    WHERE d.previous_file_id IS NOT NULL
),
earlier AS (
    SELECT d.file_id AS later_id, d.previous_file_id AS earlier_id, s.*
    FROM deliveries d JOIN stored s ON s.file_id = d.previous_file_id
),
compared AS (
    SELECT coalesce(n.later_id, o.later_id) AS file_id, coalesce(n.earlier_id, o.earlier_id) AS previous_file_id,
        coalesce(n.row_no, o.row_no) AS row_no,
        CASE WHEN o.row_no IS NULL THEN 'added' WHEN n.row_no IS NULL THEN 'removed' ELSE 'changed' END AS change,
        list_filter(["""
    + ", ".join(
        f"CASE WHEN {_stored('n', c)} IS DISTINCT FROM {_stored('o', c)} THEN '{c}' END" for c in _OBS_VALUES
    )
    + f"""], lambda c: c IS NOT NULL) AS names,
        {_stored('o', 'hours')} AS old_hours, {_stored('n', 'hours')} AS new_hours
    FROM later n FULL JOIN earlier o ON n.later_id = o.later_id AND n.row_no = o.row_no
)
SELECT file_id, previous_file_id, row_no, change, CASE WHEN change = 'changed' THEN names END AS changed_columns,
    old_hours, new_hours
FROM compared WHERE len(names) > 0 OR change <> 'changed'"""
)
