"""DuckDB SQL that states what the student-table reports return, for cross-checking."""

STUDENT_TABLE_BUILD_SQL = """
SELECT CAST(id AS BIGINT) AS id, CAST(age AS BIGINT) AS age, firstName, lastName FROM students"""

STUDENTS_FIRST_ROWS_SQL = "SELECT id, firstName, lastName, age FROM students ORDER BY id LIMIT 20"

STUDENT_FLAGS_SQL = """
SELECT id, age, firstName, lastName, coalesce(age < 25, false) AS young, CAST(100 AS INTEGER) AS max_grade
FROM students"""
