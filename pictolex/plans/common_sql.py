"""DuckDB SQL expression builders shared by the built-in queries."""

WHITESPACE_CHARS = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def is_finite_sql(vector: str) -> str:
    return f"coalesce(len(list_filter({vector}, lambda x: isfinite(x))) = len({vector}), false)"


def is_well_formed_sql(vector: str) -> str:
    return f"({is_finite_sql(vector)} AND len({vector}) = 512)"


def is_usable_sql(vector: str) -> str:
    return f"({is_well_formed_sql(vector)} AND len(list_filter({vector}, lambda x: x <> 0)) > 0)"


def norm(vector: str) -> str:
    squares = f"list_transform({vector}, lambda x: x::DOUBLE * x::DOUBLE)"
    return f"CASE WHEN {is_finite_sql(vector)} THEN sqrt(coalesce(list_sum({squares}), 0)) END"


def cosine(left: str, right: str) -> str:
    return f"list_cosine_similarity({left}::DOUBLE[], {right}::DOUBLE[])"


def words(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+')"


def collapse_whitespace_sql(text: str) -> str:
    return f"trim(regexp_replace({text}, '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"


def tokens(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '{TOKEN_PATTERN}')"


def split_sentences_sql(text: str) -> str:
    return rf"string_split(regexp_replace({text}, '([.?!]) ', '\1' || chr(10), 'g'), chr(10))"


def md5_bigint_sql(text: str) -> str:
    return f"('0x' || md5({text})[:8])::BIGINT"


def json_object_sql(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def json_string_sql(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN json_extract_string({document}, '{path}') END"


def top_k_sql(
    query: str,
    k: int | str,
    partition_by: str = "question_id",
    order: str = "round(score, 9) DESC, id",
) -> str:
    """Build SQL that selects the top ``k`` rows per partition of ``query`` and adds a ``rank`` column."""
    return f"""
        SELECT *, (row_number() OVER (PARTITION BY {partition_by} ORDER BY {order}))::INT AS rank
        FROM ({query}) QUALIFY rank <= {k}"""
