"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, functions as F

# Words are runs of a-z, 0-9 and every character beyond ASCII, after A-Z are lower-cased.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = "".join(c for c in map(chr, range(128)) if not c.isalnum())

# Bytes of UTF-8 text to lower-case word bytes, everything else to a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))


def words(text: Column) -> Column:
    """The lower-cased words of a text in order; null has none."""
    # Splitting at single spaces takes a fifth of the time of a regular expression.
    spaced = F.translate(F.coalesce(text, F.lit("")), UPPER + NO_WORD, LOWER + " " * len(NO_WORD))
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    """How many words a text has; null has none."""
    return F.size(words(text)).cast("long")


def word_list(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8 bytes."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


@lru_cache(maxsize=1)
def _packed_library() -> str:
    """A zip file of this library, for executors on which it is not installed."""
    root = Path(__file__).resolve().parents[1]
    target = Path(tempfile.mkdtemp(prefix="trendline-code-")) / "trendline.zip"
    with zipfile.ZipFile(target, "w") as archive:
        for path in sorted(root.rglob("*.py")):
            archive.write(path, path.relative_to(root.parent))
    return str(target)


@lru_cache(maxsize=1)
def _ship_library(application: str, add_file: Callable[[str], None]) -> None:
    add_file(_packed_library())


def map_batches(df: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` on executors that are given this library first."""
    context = df.sparkSession.sparkContext
    _ship_library(context.applicationId, context.addPyFile)
    return df.mapInArrow(run, schema)


def text_key(text: Column) -> Column:
    """A fingerprint that, next to the id, tells rows apart that repeat an id with another text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def same_document(left: DataFrame, right: DataFrame, id_col: str = "id", key: str = "text_key") -> Column:
    """Join condition on id and text fingerprint that also matches null ids."""
    return left[id_col].eqNullSafe(right[id_col]) & (left[key] == right[key])
