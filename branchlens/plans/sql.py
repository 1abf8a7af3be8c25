"""SQL fragments shared by the reference queries of the jobs (DuckDB dialect)."""

# clean(x): lowercase, then delete characters other than letters, numbers, underscore and
# whitespace (Unicode Z plus U+0009-U+000D, U+001C-U+001F, U+0085).
NON_WORD_RE2 = r"[^\p{L}\p{N}_\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]"
SPACES_RE2 = r"[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+"


def clean_sql(expr: str) -> str:
    return f"regexp_replace(lower({expr}), '{NON_WORD_RE2}', '', 'g')"


def tokens_sql(expr: str) -> str:
    return (f"list_filter(regexp_split_to_array(regexp_replace(lower({expr}), '{NON_WORD_RE2}', '', 'g'), "
            f"'{SPACES_RE2}'), lambda x: x <> '')")


def utc_date_sql(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


def week_sql(expr: str) -> str:
    return f"CAST(date_trunc('week', {utc_date_sql(expr)}) AS DATE)"


def month_sql(expr: str) -> str:
    return f"CAST(date_trunc('month', {utc_date_sql(expr)}) AS DATE)"


# First copy of every review key, then no empty text.
STAGED_REVIEWS_CTE = """staged AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY auteur, commentaire, banque_id, date_review ORDER BY id) AS _rn
    FROM reviews)
  WHERE _rn = 1 AND commentaire IS NOT NULL AND commentaire <> '')"""

# Distinct cleaned brands of every listed place.
PLACE_BANKS_CTE = f"""banks AS (
  SELECT DISTINCT place_id, {clean_sql('bank_name')} AS bank_name
  FROM branches WHERE place_id IS NOT NULL AND bank_name IS NOT NULL)"""

# Staged directory rows.
STAGED_BRANCHES_CTE = f"""stg_branches AS (
  SELECT DISTINCT place_id, {clean_sql('bank_name')} AS bank_name, {clean_sql('branch_name')} AS branch_name,
         address, latitude, longitude
  FROM branches WHERE place_id IS NOT NULL AND bank_name IS NOT NULL)"""

# Staged reviews attributed to their banks.
REVIEW_BANKS_CTE = """rb AS (
  SELECT s.*, b.bank_name FROM staged s LEFT JOIN banks b ON b.place_id = s.banque_id)"""
