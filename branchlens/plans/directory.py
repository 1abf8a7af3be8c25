"""Jobs that learn about places and brands from the landed searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchlens.operators import directory, quality
from branchlens.plans.ingest import _HITS_SQL
from branchlens.session import job_dir
from branchlens.sources.tables_io import write_table
from branchlens.tables import read_table

_BRANDS_CTE = """sb AS (SELECT q.query, s.bank_name AS brand FROM (SELECT DISTINCT query FROM place_search) q
  JOIN search_queries s ON starts_with(lower(q.query), lower(s.bank_name))
  QUALIFY row_number() OVER (PARTITION BY q.query ORDER BY length(s.bank_name) DESC, s.bank_name) = 1)"""


def build_branch_directory(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Builds the branch directory from the searches and writes it as a table (default: below a
    fresh folder), with the results of its not-null and unique tests beside it."""
    path = path or f"{job_dir(spark, 'branch_directory')}/branches"
    rows = directory.branch_directory(read_table(spark, tables_dir, "place_search"), read_table(spark, tables_dir, "search_queries"))
    write_table(rows, path)
    written = spark.read.parquet(path)
    write_table(quality.test_suite([("branches", written, "place_id")]), f"{path}_tests")
    return written


BUILD_BRANCH_DIRECTORY_SQL = f"""WITH {_BRANDS_CTE}, h AS (SELECT * FROM ({_HITS_SQL}) WHERE place_id IS NOT NULL),
l AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY place_id
        ORDER BY fetched_at DESC, query, position, name NULLS LAST, formatted_address NULLS LAST) = 1),
b AS (SELECT place_id, brand FROM h JOIN sb ON sb.query = h.query GROUP BY place_id, brand
      QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY count(*) DESC, brand) = 1)
SELECT l.place_id, b.brand AS bank_name, l.name AS branch_name, l.formatted_address AS address
FROM l LEFT JOIN b ON b.place_id = l.place_id"""


def resolve_bank_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The searched brand that each bank name of the directory stands for."""
    return directory.resolve_bank_names(*(read_table(spark, tables_dir, t) for t in ("branches", "place_search", "search_queries")))


RESOLVE_BANK_NAMES_SQL = f"""WITH {_BRANDS_CTE},
f AS (SELECT DISTINCT place_id, brand FROM ({_HITS_SQL}) h JOIN sb ON sb.query = h.query),
p AS (SELECT DISTINCT bank_name, place_id FROM branches WHERE bank_name IS NOT NULL),
v AS (SELECT bank_name, brand, count(*) AS votes FROM p JOIN f ON f.place_id = p.place_id GROUP BY bank_name, brand
      QUALIFY row_number() OVER (PARTITION BY bank_name ORDER BY count(*) DESC, brand) = 1)
SELECT p.bank_name, any_value(v.brand) AS brand, count(p.place_id) AS places, coalesce(any_value(v.votes), 0) AS votes
FROM p LEFT JOIN v ON v.bank_name = p.bank_name GROUP BY p.bank_name"""


def place_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name that a place had, with its validity period."""
    return directory.name_periods(read_table(spark, tables_dir, "place_search"))


PLACE_NAME_HISTORY_SQL = f"""WITH h AS (SELECT * FROM ({_HITS_SQL}) WHERE place_id IS NOT NULL AND name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY place_id, fetched_at ORDER BY query, position, name) = 1),
c AS (SELECT * FROM h QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY place_id ORDER BY fetched_at))
SELECT place_id, name, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY place_id ORDER BY fetched_at) AS valid_to FROM c"""


def plan_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The searches worth paying for again, those that add most places first."""
    return directory.plan_searches(read_table(spark, tables_dir, "place_search"))
