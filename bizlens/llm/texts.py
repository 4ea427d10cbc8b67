"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.session import checkpoint_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters and characters beyond
    ASCII, with A-Z lower-cased."""
    return text.translate(_WORD_BYTES).split()


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, UPPER, UPPER.lower())


def whole(text: str | Column) -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def limit_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Hand texts to Python workers in batches of about ``size`` bytes, unless
    the session has a setting of its own.  Spark's default suits narrow rows;
    with long texts each batch is held several times over on both sides."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(size))


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it from there,
    so that later steps neither recompute it nor depend on lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def is_small(table: DataFrame, max_rows: int = 1_000_000) -> bool:
    """Whether a settled table of a few numbers a row may be broadcast."""
    return table.limit(max_rows + 1).count() <= max_rows


def sized(table: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``table`` with a broadcast hint if it ``is_small``; beyond that Spark
    shuffles both sides."""
    return F.broadcast(table) if is_small(table, max_rows) else table


_kept: dict = {}
_kept_for: int | None = None


def kept_for_stage(build: Callable) -> Callable:
    """Remember what ``build`` returns for its arguments, in each Python
    worker and for as long as the worker serves one stage.

    Workers outlive the stages they serve, so tables remembered for good would
    take memory from all later stages.
    """
    @wraps(build)
    def get(*args):
        global _kept_for
        context = TaskContext.get()
        stage = context.stageId() if context else None
        if stage != _kept_for:
            _kept.clear()
            _kept_for = stage
        key = (build, *args)
        if key not in _kept:
            _kept[key] = build(*args)
        return _kept[key]

    return get


def unused_names(table: DataFrame, *names: str) -> list[str]:
    """``names``, each with enough underscores in front to differ from every
    column of ``table``."""
    taken = {c.lower() for c in table.columns}
    return [next(n for k in range(len(taken) + 1) if (n := "_" * k + name).lower() not in taken) for name in names]
