"""Declared schemas of the poll tables and typed readers.

Tables are read with an explicit schema, never inferred: a column missing
from an older file (for example ``hide_results`` and ``voting_end_utc``,
which arrived with a later schema version) reads as null instead of failing.
All times are UTC instants (``timestamp``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _B, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "polls": _schema(
        ("poll_id", _S), ("name", _S), ("description", _S), ("author_user_id", _L), ("group_id", _L),
        ("is_enabled", _B), ("is_indexed", _B), ("created_utc", _TS), ("last_updated_utc", _TS),
        ("hide_results", _B), ("voting_end_utc", _TS),
    ),
    "poll_answers": _schema(("answer_id", _S), ("poll_id", _S), ("name", _S), ("vote_count", _I)),
    "poll_votes": _schema(
        ("poll_id", _S), ("user_id", _L), ("answer_id", _S), ("created_utc", _TS), ("last_updated_utc", _TS),
    ),
    "vote_actions": _schema(
        ("action_id", _L), ("action_utc", _TS), ("received_utc", _TS), ("poll_id", _S), ("user_id", _L),
        ("answer_id", _S), ("action", _S), ("client", _S),
    ),
    "community_groups": _schema(
        ("group_id", _L), ("name", _S), ("parent_group_id", _L), ("group_type", _S), ("created_utc", _TS),
    ),
    "site_users": _schema(
        ("user_id", _L), ("username", _S), ("display_name", _S), ("home_group_id", _L), ("is_system", _B),
        ("time_zone", _S), ("joined_utc", _TS),
    ),
    "permission_grants": _schema(
        ("group_id", _L), ("role_id", _L), ("user_id", _L), ("permission", _S), ("granted_utc", _TS),
    ),
    "poll_tags": _schema(("poll_id", _S), ("tag", _S), ("tagged_by", _L), ("tagged_utc", _TS)),
    "poll_comments": _schema(
        ("comment_id", _L), ("poll_id", _S), ("user_id", _L), ("created_utc", _TS), ("body", _S),
    ),
    "poll_likes": _schema(("poll_id", _S), ("user_id", _L), ("liked_utc", _TS)),
    "abuse_verdicts": _schema(("verdict_id", _L), ("poll_id", _S), ("verdict", _S), ("decided_utc", _TS)),
    "poll_edits": _schema(
        ("edit_id", _L), ("submitted_utc", _TS), ("actor_user_id", _L), ("poll_id", _S), ("name", _S),
        ("description", _S), ("group_id", _L), ("author_user_id", _L), ("hide_results", _B),
        ("voting_end_utc", _TS), ("clear_voting_end", _B),
        ("answers", T.ArrayType(_schema(("answer_id", _S), ("name", _S)), True)),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (a file or a folder of parquet files)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).polls``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
