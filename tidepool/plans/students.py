"""Student file loading with a quarantine for lines that do not parse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import fresh_folder
from tidepool.sources.students import bad_students, good_students, parse_students
from tidepool.sources.tables import read_table


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_students(read_table(spark, folder, "student_lines"))


def load_students(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """Good student lines as typed records; bad lines go to ``quarantine``.

    The quarantine table keeps each bad line raw with its file and line
    number.  Lines are parsed once: the parsed table is checkpointed and both
    outputs are cut from it.
    """
    parsed = _parsed(spark, folder).checkpoint(eager=True)
    bad_students(parsed).select("file_name", "line_no", "value").write.mode(
        "errorifexists").parquet(quarantine)
    return good_students(parsed).select("file_name", "line_no", "id", "name", "course", "score")


def student_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Good student lines as typed records ``id, name, course, score``;
    bad lines are written to a quarantine table under the checkpoint folder."""
    return load_students(spark, folder, fresh_folder(spark, "student-quarantine"))


def student_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table: lines that do not parse into the four typed
    fields, kept raw with file and line number."""
    quarantine = fresh_folder(spark, "student-quarantine")
    load_students(spark, folder, quarantine)
    return spark.read.parquet(quarantine)


# Expected-result SQL (DuckDB) for the jobs above; tests compare the jobs with it.
_PARSED_STUDENTS_SQL = r"""
WITH f AS (
  SELECT file_name, line_no, value,
         string_split(regexp_replace(value, '\r$', ''), ',') AS parts
  FROM student_lines
), c AS (
  SELECT file_name, line_no, value, len(parts) AS n,
         regexp_replace(parts[1], '^[ \t]+|[ \t]+$', '', 'g') AS id_t,
         regexp_replace(parts[2], '^[ \t]+|[ \t]+$', '', 'g') AS name,
         regexp_replace(parts[3], '^[ \t]+|[ \t]+$', '', 'g') AS course,
         regexp_replace(parts[4], '^[ \t]+|[ \t]+$', '', 'g') AS score_t
  FROM f
), p AS (
  SELECT *,
         CASE WHEN regexp_full_match(id_t, '[+-]?[0-9]+') THEN TRY_CAST(id_t AS BIGINT) END AS id,
         CASE WHEN regexp_full_match(score_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(score_t AS DOUBLE) END AS score
  FROM c
), g AS (
  SELECT *, coalesce(n = 4 AND id IS NOT NULL AND score IS NOT NULL, false) AS good FROM p
)
"""

STUDENT_FILE_LOAD_SQL = _PARSED_STUDENTS_SQL + """
SELECT file_name, line_no, id, name, course, score FROM g WHERE good
"""

STUDENT_BAD_LINES_SQL = _PARSED_STUDENTS_SQL + "SELECT file_name, line_no, value FROM g WHERE NOT good"
