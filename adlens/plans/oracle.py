"""Reference SQL of the jobs, by job name (see ``adlens.plans.sql``)."""

from adlens.plans.sql import all_sql

ORACLE_SQL: dict[str, str] = all_sql()
