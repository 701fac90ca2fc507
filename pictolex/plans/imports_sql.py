"""DuckDB SQL for the expected results of loads and bulk imports."""

from pictolex.plans.common_sql import (
    collapse_whitespace_sql,
    is_finite_sql,
    json_object_sql,
    json_string_sql,
    norm,
    is_well_formed_sql,
)

LOADED_POINTS = f"""
    SELECT id, point[1] AS x, point[2] AS y, text
    FROM (SELECT *, try_cast(vector AS FLOAT[]) AS point FROM (SELECT DISTINCT * FROM vector_rows))
    WHERE id IS NOT NULL AND len(point) = 2 AND {is_finite_sql("point")} AND length(text) <= 512
    QUALIFY count(*) OVER (PARTITION BY id) = 1"""

LINE_IMPORT_STATUSES = f"""
    WITH parsed AS (
        SELECT file_name, line_no, line, doc, {json_string_sql("doc", "$.text")} AS text,
            CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> 'id' AS BIGINT) END AS id,
            list_transform(json_extract(doc, '$.vector[*]'), lambda v:
                CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v::DOUBLE AS FLOAT) END
            ) AS vector
        FROM (SELECT *, {json_object_sql("line")} AS doc FROM import_lines)),
    checked AS (
        SELECT *, CASE WHEN {collapse_whitespace_sql("line")} = '' THEN 'blank' WHEN doc IS NULL THEN 'malformed'
            WHEN id IS NULL THEN 'bad_id' WHEN NOT {is_well_formed_sql("vector")} THEN 'bad_vector'
            WHEN text IS NULL OR length(text) > 512 THEN 'bad_text' END AS defect
        FROM parsed),
    decided AS (
        SELECT *, coalesce(defect, CASE WHEN id IN (SELECT id FROM passages)
            OR row_number() OVER (PARTITION BY defect, id ORDER BY file_name, line_no) > 1
            THEN 'duplicate_key' ELSE 'imported' END) AS status
        FROM checked)
    SELECT file_name, line_no, status, id,
        CASE WHEN status = 'imported' THEN text END AS text,
        CASE WHEN status = 'imported' THEN {norm("vector")} END AS norm,
        CASE WHEN status = 'imported' THEN coalesce(array_to_string(list_sort(
            list_filter(json_keys(doc), lambda k: k NOT IN ('id', 'vector', 'text'))), ','), '') END AS extra_keys
    FROM decided"""

PASSAGE_IMPORT_STATUSES = f"""
    SELECT id, status, CASE WHEN status = 'imported' THEN coalesce(lang, '_default') END AS partition_name FROM (
        SELECT id, lang,
            CASE WHEN vector IS NULL THEN 'null_vector' WHEN len(vector) = 0 THEN 'empty_vector'
                WHEN len(vector) <> 512 THEN 'wrong_dimension' WHEN NOT {is_finite_sql("vector")} THEN 'not_finite'
                WHEN text IS NULL THEN 'null_text' WHEN length(text) > 512 THEN 'text_too_long'
                WHEN meta IS NOT NULL AND {json_object_sql("meta")} IS NULL THEN 'bad_meta' ELSE 'imported' END AS status
        FROM passages)"""
