"""DuckDB SQL for vector quantization. IVF training and approximate search have no unique expected result."""

from pictolex.plans.common_sql import is_usable_sql

QUANTIZED_VECTORS = f"""
    WITH spans AS (
        SELECT *, min(x) OVER (PARTITION BY dimension) AS low, max(x) OVER (PARTITION BY dimension) AS high
        FROM (SELECT id, unnest(vector)::DOUBLE AS x, generate_subscripts(vector, 1) AS dimension
            FROM passages WHERE {is_usable_sql("vector")}))
    SELECT id, unhex(string_agg(
        printf('%02x', CASE WHEN high = low THEN 0 ELSE floor(255 * (x - low) / (high - low) + 0.5)::INT END),
        '' ORDER BY dimension)) AS codes
    FROM spans GROUP BY id"""
