"""Sets of tables that are replaced as a whole.

Copies go to two folders under a root in turn.  A copy becomes the current one when
its table ``informe``, written last of all, holds its number (``copia``).  Until
then, and after a run that fails, the former copy is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txlens.sources.files import is_written

REPORT = "informe"


def current_copy(spark: SparkSession, root: str) -> tuple[str | None, int]:
    """Folder and number of the newest complete copy under ``root``."""
    copies = [(spark.read.parquet(f"{root}/{side}/{REPORT}").first()["copia"], f"{root}/{side}")
              for side in ("a", "b") if is_written(spark, f"{root}/{side}/{REPORT}")]
    number, path = max(copies, default=(0, None))
    return path, number


def next_copy(spark: SparkSession, root: str) -> tuple[str, int]:
    """Folder and number for the copy that follows the current one."""
    current, number = current_copy(spark, root)
    return f"{root}/b" if current == f"{root}/a" else f"{root}/a", number + 1


def read_copy(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the newest complete copy."""
    path, _ = current_copy(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete copy under {root}")
    return spark.read.parquet(f"{path}/{name}")
