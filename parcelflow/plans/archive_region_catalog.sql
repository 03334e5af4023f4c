WITH lay AS (SELECT family, TableName, count(*) AS width FROM layout GROUP BY 1, 2),
ints AS (SELECT family, TableName, list(position) AS positions FROM layout WHERE lower(DateType) IN ('smallint', 'bigint') GROUP BY 1, 2),
l AS (
  SELECT archive, member, line_no,
    regexp_replace(CAST(line AS VARCHAR), '\\x0D$', '') AS t,
    split_part(replace(member, '/', chr(92)), chr(92), 1) AS family,
    'ut' || regexp_replace(split_part(replace(member, '/', chr(92)), chr(92), 2), '\.[^.]*$', '') AS TableName
  FROM extract_lines
),
p AS (
  SELECT l.*, string_split(t, '|') AS f, len(string_split(t, '|')) AS field_count, lay.width, ints.positions
  FROM l JOIN lay USING (family, TableName) LEFT JOIN ints USING (family, TableName)
),
r AS (
  SELECT *, CASE WHEN t = '' THEN 'blank'
    WHEN field_count > width THEN 'too_many_fields'
    WHEN len(list_filter(coalesce(positions, []), lambda x: x + 1 <= field_count
          AND f[x + 1] <> '' AND f[x + 1] NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')
          AND NOT regexp_full_match(f[x + 1], '-?[0-9]+'))) > 0 THEN 'bad_integer'
    ELSE 'staged' END AS status
  FROM p
),
z AS (
  SELECT archive, CASE WHEN len(string_split(t, '|')) >= 30 THEN string_split(t, '|')[30] END AS v
  FROM l WHERE family = 'ZAsmt' AND TableName = 'utMain' AND t <> ''
)
SELECT CASE WHEN v <> '' AND v NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN v END AS region, count(DISTINCT archive) AS archives, count(*) AS lines
FROM z GROUP BY 1
